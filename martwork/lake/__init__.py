"""Data lake jobs for ingestion, transformation and file maintenance.

Each module provides a job that takes its input and an output directory, and a query with the
signature ``(spark, data_dir)`` that runs the job in a scratch directory and returns its output.
"""
