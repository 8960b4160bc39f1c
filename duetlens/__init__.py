"""A PySpark warehouse for daily engagement snapshots of actor pairings."""

__version__ = "0.1.0"
