"""Batch jobs that load, convert and maintain posts, images and labels.

``run_*`` functions are jobs with explicit inputs and outputs. Functions that take
``(spark, data_dir)`` run a job on a dataset folder, write its outputs to a new workspace folder
and return the result.
"""
