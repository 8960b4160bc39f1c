"""Transform the pollers' landing data into bronze rows, and audit that data."""
