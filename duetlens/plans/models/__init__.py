"""The silver and gold models, and the daily series that the reports build on."""
