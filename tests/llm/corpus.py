"""Synthetic documents and helpers for testing the text operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that the operators use internally for intermediate columns.
CLASHING_COLUMNS = "doc row size line lines words node component count offset score part key id found deliveries".split()

SYLLABLES = {
    "aa": "ka ri to mu ne shi ya po",
    "bb": "ber sch ung ei ach keit pf ä",
    "cc": "eau oi ré ment que ç ille on",
    "dd": "ни ко ва ль ст ро да ше",
    "ee": "th ing er wh ly ed st ou",
    "ff": "ció ñ rr ez os ja ue bo",
    "gg": "αν το κε ρι μα ος πε λι",
    "hh": "sz gy ő cs ny ak ul zs",
}

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: Hashable, num_words: int, lang: str = "ee") -> str:
    """Generate `num_words` random words from the syllables of `lang`."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: Hashable, num_edits: int = 1) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang[, source]])` rows, with extra columns to expose name collisions."""
    padded_rows = [
        (*row, *(None,) * (4 - len(row)), None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return make_df(spark, padded_rows, DOCUMENTS_SCHEMA).withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS}
    )


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels
