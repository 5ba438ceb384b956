"""DataFrame transformations. They read no data sources and can be chained with ``DataFrame.transform``."""
