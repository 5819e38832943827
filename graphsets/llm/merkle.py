"""Merkle manifests for datasets: a root digest plus an inclusion proof for every row.

Each row is a leaf. Within a group, leaves are ordered by ascending `doc_id` and reduced level by
level to a subroot: each run of `arity` consecutive nodes is replaced by the digest of their
concatenation until one node remains. The subroots, ordered by group, are reduced to the root in the
same way. Digests are SHA-256 and are concatenated as lower-case hexadecimal strings.

Texts are hashed map-side and never shuffled. Leaf positions come from a rank query on the group's
bitmap, so groups are never sorted or collected. Nodes are then assigned to slots in tiles (subtrees
of a few hundred nodes), so one shuffle reduces all the levels a tile spans. Only built-in Spark
functions are used.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    transform,
)

from graphsets.llm.bitmap_rank import RankIndex, build_index, with_rank
from graphsets.plans.joins import lookup_join
from graphsets.plans.numbering import with_offset
from graphsets.plans.scratch import Snapshot, measure, snapshot
from graphsets.sources import folders

_TILE_NODES = 512
_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Leaf encoding, grouping and arity of a Merkle tree.

    A leaf is the digest of the row's `fields`, each serialised as `-` if null and otherwise as its
    length in UTF-8 bytes, a colon and its string value. Rows are grouped by the `group` column;
    groups are sorted bytewise by string value, with nulls first.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 8

    def __post_init__(self) -> None:
        if not self.fields or not 2 <= self.arity <= _TILE_NODES:
            raise ValueError(
                f"need at least one field and an arity from 2 to {_TILE_NODES}"
            )

    @property
    def tile_levels(self) -> int:
        """The number of tree levels that one tile spans."""
        return max(
            levels
            for levels in range(1, _TILE_NODES.bit_length())
            if self.arity**levels <= _TILE_NODES
        )

    @property
    def tile_nodes(self) -> int:
        """The number of slots in the bottom level of a tile."""
        return self.arity**self.tile_levels


@dataclass(frozen=True)
class Manifest:
    """A Merkle `root`, the bitmap index for locating rows, and the leaf tiles with their proof paths to the root.

    A newly built manifest is only valid within its scratch scope; call `save` to persist it.
    """

    tree: MerkleTreeConfig
    root: str
    index: RankIndex
    tiles: Snapshot

    def save(self, path: str) -> None:
        """Write the manifest to a new directory."""
        spark = self.tiles.df.sparkSession
        folders.require_absent(spark, path)
        self.index.containers.df.write.parquet(folders.join_path(path, "bitmaps"))
        self.tiles.df.write.parquet(folders.join_path(path, "tiles"))
        metadata = {
            **vars(self.tree),
            "fields": list(self.tree.fields),
            "root": self.root,
        }
        columns = (lit(value).alias(name) for name, value in metadata.items())
        spark.range(1, numPartitions=1).select(*columns).write.parquet(
            folders.join_path(path, "head")
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> Manifest:
        """Load a saved manifest."""
        metadata, bitmaps, tiles = (
            spark.read.parquet(folders.join_path(path, name))
            for name in ("head", "bitmaps", "tiles")
        )
        metadata = metadata.first()
        containers = measure(bitmaps, repeating="count(repeats)")
        index = RankIndex(containers, bool(containers.metrics["repeating"]))
        return Manifest(
            MerkleTreeConfig(tuple(metadata.fields), metadata.group, metadata.arity),
            metadata.root,
            index,
            measure(tiles),
        )


def build_manifest(
    docs: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
) -> Manifest:
    """Build a manifest over all rows, regardless of length. Columns not named in `config` are ignored.

    Every row becomes a leaf, including duplicates. A null `doc_id` sorts first in its group, and rows
    with the same id are ordered by leaf digest. A single leaf is its group's subroot, and a single
    subroot is the root. The root of an empty table is the digest of the empty string.
    """
    leaves = snapshot(_build_leaves(docs, config))
    index = build_index(leaves.df)
    group_sizes = snapshot(
        index.containers.df.groupBy("group").agg(expr("sum(size) AS size")),
        most="nvl(max(size), 0)",
    )
    nodes_df = _assign_positions(leaves, index).selectExpr(
        "group", "position", "leaf AS node"
    )
    tiers = _build_tile_tiers(
        lookup_join(nodes_df, {"group": group_sizes}),
        group_sizes.metrics["most"],
        config,
    )

    # Build the top-level tree by treating the subroots as the nodes of one additional group.
    ordered_df = with_offset(tiers[-1].df.select("group", "top"), ["group"])
    subroots = snapshot(
        ordered_df.selectExpr(
            "group AS own_group", "top AS own_top", "'' AS group", "offset AS position"
        )
    )
    top_tiers = _build_tile_tiers(
        subroots.df.selectExpr("*", "own_top AS node", f"{subroots.rows}L AS size"),
        subroots.rows,
        config,
    )
    root = top_tiers[-1].metrics["top"] or hashlib.sha256().hexdigest()

    top_tiles = _with_root_paths(
        top_tiers,
        top_tiers[-1].df.selectExpr("*", "top AS subroot", f"{_EMPTY_PROOF} AS above"),
        config,
    )
    proofs_df = _with_proofs(subroots.df, top_tiles, config)
    proofs_df = proofs_df.selectExpr(
        "own_group AS group", "own_top AS subroot", "proof AS above"
    )
    return Manifest(
        config,
        root,
        index,
        _with_root_paths(
            tiers, lookup_join(tiers[-1], {"group": snapshot(proofs_df)}), config
        ),
    )


def verify_rows(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return `(doc_id, position, leaf, subroot, root, proof, folded_root, verified)` for each row of `docs`.

    The leading columns are looked up in the manifest by the row's group and id. `proof` has one
    `(before, after)` step per level up to the root, holding the concatenated left and right siblings.
    `folded_root` is the root recomputed from the row's own leaf digest and that proof, and `verified`
    is true if it equals `root`. Rows missing from the manifest get null lookup values and fail
    verification. If an id occurs several times in the manifest, its rows are assigned to those
    positions in leaf digest order.
    """
    leaves_df = _assign_positions(
        snapshot(_build_leaves(docs, manifest.tree)), manifest.index
    )
    leaves_df = leaves_df.selectExpr(
        "id AS doc_id", "group", "position", "leaf AS claimed"
    )
    proofs_df = _with_proofs(leaves_df, manifest.tiles, manifest.tree).select(
        "doc_id",
        "position",
        col("node").alias("leaf"),
        "subroot",
        lit(manifest.root).alias("root"),
        "proof",
        folded_root("claimed", "proof").alias("folded_root"),
    )
    return proofs_df.selectExpr("*", "folded_root <=> root AS verified")


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof, leaf, lambda node, step: sha2(concat(step.before, node, step.after), 256)
    )


def concat_sibling_digests(proof: Column | str) -> Column:
    """Concatenate all sibling digests in a proof, level by level and left to right."""
    return array_join(
        transform(proof, lambda step: concat(step.before, step.after)), ""
    )


def _build_leaves(docs: DataFrame, config: MerkleTreeConfig) -> DataFrame:
    """Return `(group, id, leaf, serial)`. The `group` key is never null and preserves the groups' sort order."""
    values = [col(name).cast("string") for name in config.fields]
    encoded_fields = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return docs.select(
        coalesce(concat(lit("="), col(config.group).cast("string")), lit("")).alias(
            "group"
        ),
        col("doc_id").cast("long").alias("id"),
        sha2(concat(*encoded_fields), 256).alias("leaf"),
        monotonically_increasing_id().alias("serial"),
    )


def _assign_positions(leaves: Snapshot, index: RankIndex) -> DataFrame:
    """Return `(group, id, leaf, position)`; `position` is null if the index has no entry available for the row."""
    ranked_df = with_rank(leaves.df, index)
    if not index.has_repeats:
        return ranked_df.selectExpr("group", "id", "leaf", "rank AS position")
    ranked_df = snapshot(ranked_df).df
    unique_df = ranked_df.where("nvl(sharing, 1) = 1").selectExpr(
        "group", "id", "leaf", "rank AS position"
    )
    duplicates_df = with_offset(
        ranked_df.where("sharing > 1"), ["leaf", "serial"], within=["group", "rank"]
    )
    return unique_df.union(
        duplicates_df.selectExpr(
            "group", "id", "leaf", "IF(offset < sharing, rank + offset, NULL)"
        )
    )


def _build_tile_tiers(
    nodes_df: DataFrame, max_group_size: int, config: MerkleTreeConfig
) -> list[Snapshot]:
    """Reduce `(group, size, position, node)` to tiers of `(group, tile, levels, top)` until each group has one tile.

    `size` is the number of nodes in the group, at most `max_group_size`. `levels` holds the tile's
    nodes at each level where the group still has more than one node.
    """
    arity = config.arity
    num_slots = config.tile_nodes
    tiers = []
    while not tiers or num_slots ** len(tiers) < max_group_size:
        slots_df = nodes_df.groupBy(
            "group", "size", expr(f"position DIV {num_slots} AS tile")
        ).agg(
            expr(
                f"map_from_entries(collect_list(struct(int(position % {num_slots}), node))) AS slots"
            )
        )
        last_level = "element_at(levels, -1)"
        parents_expr = f"""transform(sequence(1, size({last_level}), {arity}),
                                start -> sha2(array_join(slice({last_level}, start, {arity}), ''), 256))"""
        leaves_per_node = ", ".join(
            f"{num_slots ** len(tiers) * arity**level}L"
            for level in range(config.tile_levels)
        )
        levels_expr = f"""aggregate(filter(array({leaves_per_node}), covered -> covered < size),
                               array(transform(sequence(0, size(slots) - 1), slot -> slots[slot])),
                               (levels, covered) -> array_append(levels, {parents_expr}))"""
        tiles_df = slots_df.selectExpr(
            "* EXCEPT (slots)", f"stack(1, {levels_expr}) AS levels"
        ).selectExpr(
            "* EXCEPT (levels)",
            "slice(levels, 1, size(levels) - 1) AS levels",
            f"{last_level}[0] AS top",
        )
        tiers.append(snapshot(tiles_df, top="max(top)"))
        nodes_df = tiers[-1].df.selectExpr(
            "group", "size", "tile AS position", "top AS node"
        )
    return tiers


def _with_root_paths(
    tiers: list[Snapshot], top_tier_df: DataFrame, config: MerkleTreeConfig
) -> Snapshot:
    """Propagate `subroot` and the proof steps `above` each tile down from the top tier, and return the lowest tier."""
    tiles = snapshot(top_tier_df)
    for tier in reversed(tiers[:-1]):
        proofs_df = _with_proofs(
            tier.df.selectExpr("group", "tile AS position", "levels", "top"),
            tiles,
            config,
        )
        tiles = snapshot(
            proofs_df.selectExpr(
                "group",
                "position AS tile",
                "levels",
                "top",
                "subroot",
                "proof AS above",
            )
        )
    return tiles


def _with_proofs(df: DataFrame, tiles: Snapshot, config: MerkleTreeConfig) -> DataFrame:
    """Look up each `(group, position, ...)` row in `tiles` and add its `node`, `subroot` and `proof`."""

    def build_step_expr(level: int) -> str:
        nodes = f"get(tile_levels, {level})"
        node_index = f"int(slot DIV {config.arity**level})"
        num_left = f"{node_index} % {config.arity}"
        return f"""struct(array_join(slice({nodes}, {node_index} - {num_left} + 1, {num_left}), '') AS before,
                          array_join(slice({nodes}, {node_index} + 2, {config.arity - 1} - {num_left}), '') AS after)"""

    steps_expr = f"slice(array({', '.join(map(build_step_expr, range(config.tile_levels)))}), 1, size(tile_levels))"
    num_slots = config.tile_nodes
    keyed_df = df.selectExpr(
        "*", f"position DIV {num_slots} AS tile", f"int(position % {num_slots}) AS slot"
    )
    tile_lookup = tiles.select(
        "group", "tile", "levels AS tile_levels", "top AS tile_top", "subroot", "above"
    )
    return lookup_join(keyed_df, {("group", "tile"): tile_lookup}, "left").selectExpr(
        *df.columns,
        "nvl(get(get(tile_levels, 0), slot), tile_top) AS node",
        "subroot",
        f"concat({steps_expr}, above) AS proof",
    )
