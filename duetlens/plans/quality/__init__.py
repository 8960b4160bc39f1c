"""Data quality checks and feed monitoring. These report issues and never drop or modify rows."""
