"""Incremental loads that merge successive batches into tables without rereading earlier input.

The ``delivery`` parameter of a load is its batch ID.
"""
