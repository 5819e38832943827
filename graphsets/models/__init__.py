"""Models that are trained on graph or set data, persisted, and evaluated on held-out data."""
