"""Structured Streaming jobs.

Each ``start_*`` function takes a stream of raw lines and an output directory, and returns the running query. The
directory holds the job's tables and checkpoint, so restarting with the same directory resumes the job with
exactly-once semantics. Without a ``trigger``, a job processes all available data and then stops.
"""
