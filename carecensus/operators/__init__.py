"""DataFrame transformations for the registry, independent of input and output paths."""
