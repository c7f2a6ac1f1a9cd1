"""DataFrame transformations that take rules as arguments and can be chained with ``DataFrame.transform``."""
