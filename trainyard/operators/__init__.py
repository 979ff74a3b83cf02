"""DataFrame transformations. They compose with ``DataFrame.transform``."""
