"""Batch jobs that run the plans, write the results to a warehouse and report the outcome."""
