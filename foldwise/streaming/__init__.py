"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame and a directory for the query's tables and
checkpoint. Restarting with the same directory resumes the query without losing or duplicating rows.
By default a query processes all available data and stops; pass `every="1 minute"` to keep it running.

Each `stream_*` function takes `(spark, data_dir)` like a batch job, runs its query until the source
table in that directory is fully processed, and returns the saved result.
"""
