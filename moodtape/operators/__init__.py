"""DataFrame-to-DataFrame transformations, independent of input paths."""
