"""SQL predicates on edges. Spark orders NaN above infinity, so the range checks also exclude NaN."""

HAS_ENDPOINTS = "src IS NOT NULL AND dst IS NOT NULL"
"""Both endpoints of the edge are non-null."""

FINITE_WEIGHT = "weight > double('-inf') AND weight < double('inf')"
"""The weight is finite and can be included in a mean."""

ROUTABLE_WEIGHT = "weight >= 0 AND weight < double('inf')"
"""The weight is finite and non-negative, as shortest-path searches require."""

TOLERANCE = 1e-9
"""Path lengths within this tolerance are treated as equal, because floating-point sums are order-dependent."""
