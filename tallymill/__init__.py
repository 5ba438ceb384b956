"""Spark analytics for text corpora, web access logs, daily stock prices and link graphs."""

__version__ = "0.1.0"
