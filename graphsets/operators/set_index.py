"""Exact matching of incoming sets against a stored collection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from graphsets.functions.literals import double
from graphsets.functions.sets import validate_threshold
from graphsets.operators.blocking import (
    Blocking,
    jaccard_min_overlap_sql,
    plausible_pairs,
)
from graphsets.operators.encoding import (
    EncodedCollection,
    Vocabulary,
    build_vocabulary,
    encode,
    expand_classes,
)
from graphsets.operators.sets import postings
from graphsets.operators.similarity import score_classes
from graphsets.plans.joins import fan_out, lookup_join
from graphsets.plans.scratch import (
    Snapshot,
    measure,
    snapshot,
    make_parallel_and_reusable,
)
from graphsets.sources import folders
from graphsets.sources.tables import Table

_INDEX_TABLES = ("vocabulary", "classes", "members", "runners_up", "keys", "settings")


@dataclass(frozen=True)
class SetIndex:
    """An index of stored sets, encoded once and reused to match any number of batches.

    The blocking keys of a small batch are broadcast, so the stored keys are scanned but not shuffled.
    `runners_up` holds the second-smallest record id of each class with more than one record.
    """

    threshold: float
    vocabulary: Vocabulary
    classes: Snapshot
    members: Snapshot
    runners_up: Snapshot
    keys: DataFrame

    @classmethod
    def build(cls, stored: DataFrame, threshold: float) -> SetIndex:
        """Build an index from `(id, tokens)` rows. Unless saved, it is valid only within the scratch scope."""
        threshold = validate_threshold(threshold)
        postings_df = postings(make_parallel_and_reusable(stored))
        vocabulary = build_vocabulary(postings_df, min_frequency=1)
        collection = encode(postings_df, vocabulary)
        keys = Blocking(vocabulary.is_common, threshold, threshold).keys_b(
            collection.classes.df
        )
        duplicates = collection.members.df.where("member <> id")
        runners_up = snapshot(
            duplicates.groupBy("id").agg(expr("min(member) AS runner_up"))
        )
        return cls(
            threshold,
            vocabulary,
            collection.classes,
            collection.members,
            runners_up,
            keys,
        )

    def save(self, folder: str) -> None:
        """Save the index as tables. It can be loaded only after all of them have been written."""
        spark = self.keys.sparkSession
        settings = spark.sql(
            "SELECT ? AS threshold, ? AS is_common",
            args=[self.threshold, self.vocabulary.is_common],
        )
        dfs = (
            self.vocabulary.tokens.df,
            self.classes.df,
            self.members.df,
            self.runners_up.df,
            self.keys,
            settings,
        )
        for name, df in zip(_INDEX_TABLES, dfs):
            Table(spark, folders.join_path(folder, name), df.schema).replace(df)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SetIndex:
        """Load a saved index. Raises `FileNotFoundError` if it does not exist."""
        tokens, classes, members, runners_up, keys, settings = (
            Table.open(spark, folders.join_path(folder, name)).read()
            for name in _INDEX_TABLES
        )
        threshold, is_common = settings.first()
        classes = measure(classes, largest="nvl(max(copies), 0)")
        vocabulary = Vocabulary(measure(tokens), is_common)
        return cls(
            threshold, vocabulary, classes, measure(members), measure(runners_up), keys
        )

    def matches(self, incoming: DataFrame) -> DataFrame:
        """Return `(incoming_id, stored_id, similarity)` for every pair that meets the threshold."""
        batch, pairs = self._class_matches(incoming)
        renamed_pairs = pairs.selectExpr(
            "id_a AS incoming_id", "id_b AS stored_id", "similarity"
        )
        return expand_classes(
            batch.expand(renamed_pairs, "incoming_id"),
            "stored_id",
            self.members,
            self.classes.metrics["largest"],
        )

    def best_matches(self, incoming: DataFrame) -> DataFrame:
        """Return `(id, match_count, best_id, best_similarity)` for each incoming `(id, tokens, own_id)`.

        The stored record `own_id` is excluded from the matches. Similarity ties are broken by the
        smallest id. Duplicates in the stored collection are counted without being expanded into rows.
        """
        batch, pairs = self._class_matches(incoming.select("id", "tokens"))
        own_class = self.members.select("member AS own_id", "id AS own_class")
        queries = lookup_join(
            incoming.select("id", "own_id"), {"own_id": own_class}, "left"
        )
        matched = batch.expand(
            pairs.selectExpr("id_a AS id", "id_b", "copies_b", "similarity"), "id"
        )
        runners_up = self.runners_up.select("id AS id_b", "runner_up")
        match_summary = (
            lookup_join(matched, {"id": snapshot(queries), "id_b": runners_up}, "left")
            .selectExpr(
                "id",
                "copies_b - IF(own_class <=> id_b, 1, 0) AS others",
                "struct(-similarity AS negated, IF(own_id <=> id_b, runner_up, id_b) AS id) AS match",
            )
            .where("others > 0")
            .groupBy("id")
            .agg(expr("sum(others) AS match_count"), expr("min(match) AS best"))
        )
        return (
            incoming.select("id")
            .join(match_summary, "id", "left")
            .selectExpr(
                "id",
                "nvl(match_count, 0) AS match_count",
                "best.id AS best_id",
                "-best.negated AS best_similarity",
            )
        )

    def _class_matches(
        self, incoming: DataFrame
    ) -> tuple[EncodedCollection, DataFrame]:
        batch = encode(postings(incoming), self.vocabulary, least_share=self.threshold)
        blocking = Blocking(self.vocabulary.is_common, self.threshold, self.threshold)
        key_matches = fan_out(
            snapshot(blocking.keys_a(batch.classes.df)), self.keys, "key"
        )
        candidates = plausible_pairs(
            key_matches, jaccard_min_overlap_sql(self.threshold)
        )
        scored = score_classes(candidates, batch.classes, self.classes)
        return batch, scored.where(f"similarity >= {double(self.threshold)}")


def match_collections(
    incoming: DataFrame, stored: DataFrame, threshold: float
) -> DataFrame:
    """Return the exact Jaccard join of two collections as `(incoming_id, stored_id, similarity)`."""
    return SetIndex.build(stored, threshold).matches(incoming)
