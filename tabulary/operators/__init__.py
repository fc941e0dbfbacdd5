"""DataFrame transformations that do not read input files or depend on the current time."""
