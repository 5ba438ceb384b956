"""Batch jobs that read input paths, write to an output directory and return their main result.

Inputs are text files or a Parquet archive of their lines (see :mod:`tallymill.sources.text`). Invalid lines do
not fail a job.
"""
