"""SQL expressions for an exact edit similarity check that runs in linear time on texts with sparse edits."""

from __future__ import annotations

_CHUNK_CHARS = 16
_SLACK_BYTES = 128


def is_similar(a: str, b: str, min_similarity: float) -> str:
    """Build a SQL predicate for `1 - levenshtein(a, b) / max(length(a), length(b)) >= min_similarity`.

    The quadratic exact distance is computed only when the upper bound is inconclusive, and only
    after stripping the common prefix and suffix.
    """
    max_edits = (
        f"int(floor({1 - min_similarity}D * greatest(length({a}), length({b})) + 1e-9))"
    )
    min_length = f"least(length({a}), length({b}))"
    trimmed_texts = ", ".join(
        f"substr({text}, head + 1, length({text}) - head - tail)" for text in (a, b)
    )
    exact_check = _let(
        "tail",
        _common_affix_length("right", a, b, f"{min_length} - head"),
        f"levenshtein({trimmed_texts}, allowed) >= 0",
    )
    return _let(
        "allowed",
        max_edits,
        f"""CASE WHEN abs(length({a}) - length({b})) > allowed THEN false
                 WHEN {edit_distance_upper_bound(a, b)} <= allowed THEN true
                 ELSE {_let("head", _common_affix_length("left", a, b, min_length), exact_check)} END""",
    )


def edit_distance_upper_bound(a: str, b: str) -> str:
    """Build a SQL expression for an upper bound on the Levenshtein distance.

    `a` is split into short chunks once. Each chunk is searched for near the current position in `b`,
    tracked as a byte offset for constant-time access, and only the gaps between matches are compared.
    """
    chunks = f"regexp_extract_all({a}, '(?s).{{1,{2 * _CHUNK_CHARS - 1}}}+$|.{{{_CHUNK_CHARS}}}', 0)"
    search_window = f"string(substr(bytes, done.at, 2 * octet_length(done.missed) + {_SLACK_BYTES}))"
    state_after_match = """struct('' AS missed, done.at + octet_length(gap) + octet_length(piece) AS at,
                      done.cost + levenshtein(done.missed, gap) AS cost)"""
    return _let(
        "bytes",
        f"binary({b})",
        f"""aggregate(
            {chunks},
            struct('' AS missed, 1 AS at, 0 AS cost),
            (done, piece) -> IF(contains({search_window}, piece),
                                {_let("gap", f"substring_index({search_window}, piece, 1)", state_after_match)},
                                struct(done.missed || piece AS missed, done.at AS at, done.cost AS cost)),
            done -> done.cost + levenshtein(done.missed, string(substr(bytes, done.at))))""",
    )


def _common_affix_length(side: str, a: str, b: str, max_length: str) -> str:
    """Build a SQL binary search for the length of the common prefix (`left`) or suffix (`right`) of two texts."""
    steps = f"array({', '.join(str(2**power) for power in reversed(range(30)))})"
    can_extend = f"step <= most - known AND {side}({a}, known + step) = {side}({b}, known + step)"
    return _let(
        "most",
        max_length,
        f"aggregate({steps}, 0, (known, step) -> IF({can_extend}, known + step, known))",
    )


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
