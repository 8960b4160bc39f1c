"""Reporting tables for the dashboard: comparisons, rankings, momentum, timing and launches."""
