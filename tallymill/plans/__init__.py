"""Predefined queries over a data directory (see :mod:`tallymill.sources.tables`), each taking ``(spark, data_dir)``.

Queries that run a job or a stream write their side outputs to a scratch directory, which is deleted when the
application exits. Call the job directly to keep them.

If a query ``name`` can be expressed in SQL, the adjacent ``NAME_SQL`` constant holds a DuckDB reference
implementation, written for clarity rather than scale. The tests compare the results of the two.
"""
