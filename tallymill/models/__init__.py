"""Models trained on the four kinds of data. Features are Spark aggregates; only parameters reach the driver."""
