"""Structured Streaming jobs that update tables incrementally.

A job takes a streaming DataFrame and a root folder, and returns configured writers for
``run_streams``. Its checkpoints and tables share that folder and must be kept together, so that a
stopped job can resume without losing or duplicating rows. A query function taking
``(spark, data_dir)`` runs a job over all available source data and returns the stored result.

Jobs that close hourly windows advance their watermark only after the backlog is drained, so they
run their own stream and must be rerun for each new delivery of data.
"""
