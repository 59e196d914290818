"""Structured Streaming jobs.

``start_*`` functions return a running query that can be stopped and resumed from its checkpoint.
Functions taking ``(spark, data_dir)`` stream an entire dataset folder and return the final table.
"""
