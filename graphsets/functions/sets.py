"""SQL expressions for sets represented as arrays."""

from __future__ import annotations

from graphsets.functions.literals import double


def validate_threshold(threshold: float) -> float:
    """Return the similarity threshold as a float, raising `ValueError` unless 0 < t <= 1."""
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must satisfy 0 < t <= 1, not {threshold}")
    return float(threshold)


def distinct_tokens(tokens: str) -> str:
    """Return SQL for an array's distinct non-null elements, in any order. A null array is treated as empty."""
    return f"nvl(array_except({tokens}, array(NULL)), array())"


def sorted_set(tokens: str) -> str:
    """Return SQL for an array's distinct non-null elements, sorted ascending. A null array is treated as empty."""
    return f"sort_array({distinct_tokens(tokens)})"


def jaccard(
    shared: str = "shared", size_a: str = "size_a", size_b: str = "size_b"
) -> str:
    """Return SQL for Jaccard similarity from the intersection and set sizes; 0 if either set is empty."""
    return f"nvl(try_divide({shared}, {size_a} + {size_b} - {shared}), 0D)"


def prefix_length(size: str, threshold: float) -> str:
    """Return SQL for the prefix length that guarantees a shared token with any set meeting the threshold.

    An epsilon is subtracted before taking the ceiling: in floating point, 0.28 * 25 is just above 7,
    which would shorten the prefix and miss a pair that lies exactly on the threshold.
    """
    return f"int({size} - greatest(ceil({double(threshold)} * {size} - 1e-9), 1) + 1)"


def meets_percent(percent: int) -> str:
    """Return an exact integer predicate on `shared`, `size_a` and `size_b` for Jaccard similarity >= `percent`%."""
    validate_threshold(percent / 100)
    return f"(shared > 0 AND 100 * shared >= {percent} * (size_a + size_b - shared))"


def total(numbers: str) -> str:
    """Return SQL that sums an array of doubles in array order."""
    return f"aggregate({numbers}, 0D, (so_far, number) -> so_far + number)"


def shared_weight(weights_a: str, weights_b: str) -> str:
    """Return SQL for the total weight of the tokens present in both token-to-weight maps."""
    return total(
        f"map_values(map_zip_with({weights_a}, {weights_b}, (token, a, b) -> IF(a = b, a, 0D)))"
    )
