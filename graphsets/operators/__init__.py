"""DataFrame transformations for graphs and collections of sets."""
