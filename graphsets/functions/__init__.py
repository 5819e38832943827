"""Row-level expressions, returned as SQL strings that can be composed with f-strings."""
