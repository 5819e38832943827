"""SQL expressions for parsing and formatting text.

Spark's casts are lenient: they trim whitespace and accept `NaN` or `1.5d` as doubles. These parsers
validate the format first, so a malformed field becomes null instead of a plausible number.
"""

from __future__ import annotations

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

ROUTE_SEPARATOR = "->"


def fields(text: str) -> str:
    """Split text into non-empty fields on ASCII spaces, tabs, CRs and LFs. Null text yields an empty array."""
    normalized = (
        rf"replace(replace(replace(nvl({text}, ''), '\t', ' '), '\r', ' '), '\n', ' ')"
    )
    return f"array_remove(split({normalized}, ' '), '')"


def parse_integer(field: str) -> str:
    """Parse optionally signed ASCII digits as a 64-bit integer; null if invalid."""
    return f"IF({field} RLIKE r'{_INTEGER_PATTERN}', try_cast({field} AS BIGINT), NULL)"


def parse_finite_decimal(field: str) -> str:
    """Parse a decimal with optional sign and exponent as a double; null if it is invalid or overflows."""
    number = f"try_cast({field} AS DOUBLE)"
    return f"IF({field} RLIKE r'{_DECIMAL_PATTERN}' AND abs({number}) < double('inf'), {number}, NULL)"


def format_route(path: str) -> str:
    """Format an array of node ids as `4->2->0`."""
    return f"array_join(CAST({path} AS ARRAY<STRING>), '{ROUTE_SEPARATOR}')"
