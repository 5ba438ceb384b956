"""Operators on a directed multigraph represented as vertex and edge DataFrames."""
