"""Batch jobs that keep warehouse tables up to date across runs.

Each job takes the current source data and the warehouse directory, which holds all of its state.
The same call therefore handles the initial load, subsequent loads and recovery after a failure.
Queries with the signature ``(spark, data_dir)`` replay a job's runs over the feed history in a
scratch directory and return the stored result.
"""
