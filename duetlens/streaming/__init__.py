"""Structured Streaming jobs. Each processes all available data, stops, and resumes from its checkpoint when rerun.

No job uses a watermark: a rerun may correct any past date, so late data is never dropped.
"""
