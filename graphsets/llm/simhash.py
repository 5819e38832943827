"""Wide SimHash fingerprints and pigeonhole bucketing, using only built-in Spark functions.

A fingerprint consists of several independent 63-bit SimHashes (Charikar, 2002), each split into five
blocks. Two fingerprints whose Hamming distance is less than their block count must match on some
blocks, and far more distant ones usually do (Manku, Jain and Das Sarma, 2007). Rows are *neighbours*
if they match on a configured number of blocks, fall into the same length bin for the first of those
blocks, and have a small overall Hamming distance.

Rows are initially bucketed by one block. Oversized buckets are repeatedly split by an additional block,
up to the configured number, so splitting never separates neighbours and the result is the same at any scale.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import Snapshot, snapshot
from graphsets.plans.settings import TILE_ROWS, get_task_count

_HASH_BITS = 63
_BLOCKS_PER_HASH = 5
_MOST_BLOCK_BITS = 13
_BLOCK_STARTS = tuple(
    _HASH_BITS * i // _BLOCKS_PER_HASH for i in range(_BLOCKS_PER_HASH + 1)
)
_NARROW_LANE, _WIDE_LANE = 3, 9
_FEATURES_PER_BATCH = 2**_NARROW_LANE - 1
_MAX_LANE_FEATURES = 2**_WIDE_LANE - 2 - _FEATURES_PER_BATCH
_BLOCKS_PER_PASS = 10
_HOT_KEY_SAMPLE_HITS = 50
_ROW_BITS = 31
_RUN_STEPS = (1, 4, 16, 128)

# The low bits of a bucket key store the index of its first block. Keys produced by a split are negative.
_FIRST_BLOCK_BITS = 6
_FIRST_BLOCK_EXPR = f"int(bucket & {2**_FIRST_BLOCK_BITS - 1})"


@dataclass(frozen=True)
class SimHashConfig:
    """Parameters that determine which rows are neighbours.

    Neighbours match on `agreeing` blocks of their `hashes` SimHashes and differ in at most a fraction
    `max_differing` of all bits. Each bit differs with probability `acos(cosine) / pi`, which is 0.1 if
    one feature in twenty is replaced. More hashes improve recall for distant rows. Each additional
    matching block lowers recall but scales to thousands of times as many rows; two suit about 10^11.
    Each length bin spans a factor of `length_span`, with boundaries offset from block to block.
    """

    hashes: int = 4
    agreeing: int = 2
    max_differing: float = 0.1875
    length_span: float = 1.5

    def __post_init__(self) -> None:
        if (
            not 0 < self.agreeing <= self.blocks <= 2**_FIRST_BLOCK_BITS
            or self.length_span <= 1
        ):
            raise ValueError(
                "need 1 to 12 hashes, no more agreeing blocks than they have, and length_span above 1"
            )

    @property
    def blocks(self) -> int:
        """The total number of blocks in a fingerprint."""
        return self.hashes * _BLOCKS_PER_HASH

    @property
    def columns(self) -> list[str]:
        """The names of the fingerprint columns."""
        return [f"simhash{i}" for i in range(self.hashes)]

    @property
    def radius(self) -> int:
        """The maximum Hamming distance between close fingerprints."""
        return int(_HASH_BITS * self.hashes * self.max_differing)

    def are_close(self, left_prefix: str = "", right_prefix: str = "other_") -> str:
        """Return a SQL predicate testing whether the fingerprints with these column prefixes are within `radius`."""
        hamming_distance = " + ".join(
            f"bit_count({left_prefix}{name} ^ {right_prefix}{name})"
            for name in self.columns
        )
        return f"{hamming_distance} <= {self.radius}"

    def are_neighbours(self) -> str:
        """Return a SQL predicate testing whether two fingerprints in a `bucket` are neighbours via its first block."""
        block_matches = (
            f"int({block} >= {_FIRST_BLOCK_EXPR} AND {_extract_simhash_block(f'{name} ^ other_{name}', block % _BLOCKS_PER_HASH)} = 0)"
            for block in range(self.blocks)
            for name in [self.columns[block // _BLOCKS_PER_HASH]]
        )
        return f"{self.are_close()} AND {' + '.join(block_matches)} >= {self.agreeing}"


def compute_fingerprints(df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Replace the `features` array with its fingerprint, dropping rows without features and merging duplicates.

    Votes for many bits are counted in parallel within one long: first per batch of seven features in
    3-bit lanes, then per row in 9-bit lanes. A row with enough features to overflow a 9-bit lane
    (about 500) is split into equal segments and gets one fingerprint per segment.
    """
    key_columns = [name for name in df.columns if name != "features"]
    batch_offsets = range(_FEATURES_PER_BATCH)
    batches_df = (
        df.selectExpr("*", "nvl(size(features), 0) AS size")
        .selectExpr(
            "*",
            f"explode(IF(size > 0, sequence(0, size - 1, {_FEATURES_PER_BATCH}), NULL)) AS start",
        )
        .selectExpr(
            *key_columns,
            f"bigint(start) * (size DIV {_MAX_LANE_FEATURES} + 1) DIV size AS stretch",
            f"least(size - start, {_FEATURES_PER_BATCH}) AS voters",
            # Positions past the last feature hash to 0, both here and in the derived hashes below.
            *(
                f"xxhash64(get(features, start + {i})) ^ xxhash64(NULL) AS bits{i}"
                for i in batch_offsets
            ),
        )
    )

    def build_vote_count_expr(hash_index: int, bit: int) -> str:
        hash_exprs = (
            f"xxhash64(bits{i} ^ {hash_index}L) ^ xxhash64({hash_index}L)"
            for i in batch_offsets
        )
        narrow_counts = " + ".join(
            f"(shiftright({expr}, {bit % _NARROW_LANE}) & {_fill_lanes(_NARROW_LANE)})"
            for expr in hash_exprs
        )
        wide_counts = f"shiftright({narrow_counts}, {bit - bit % _NARROW_LANE}) & {_fill_lanes(_WIDE_LANE, _FEATURES_PER_BATCH)}"
        return f"sum({wide_counts}) AS votes{hash_index}_{bit}"

    def build_majority_expr(hash_index: int) -> str:
        majority_bits = (
            f"shiftright(head_start + votes{hash_index}_{bit}, {_WIDE_LANE - 1})"
            for bit in range(_WIDE_LANE)
        )
        return " | ".join(
            f"shiftleft({lanes} & {_fill_lanes(_WIDE_LANE)}, {bit})"
            for bit, lanes in enumerate(majority_bits)
        )

    votes_df = batches_df.groupBy(*key_columns, "stretch").agg(
        F.expr("sum(voters) AS voters"),
        *(
            F.expr(build_vote_count_expr(hash_index, bit))
            for hash_index in range(config.hashes)
            for bit in range(_WIDE_LANE)
        ),
    )
    # Bias each lane so that its top bit is set if and only if more than half of the features voted for it.
    bias_expr = f"({2 ** (_WIDE_LANE - 1) - 1} - shiftright(voters, 1)) * {_fill_lanes(_WIDE_LANE)} AS head_start"
    return votes_df.selectExpr("*", bias_expr).selectExpr(
        *key_columns,
        *(
            f"{build_majority_expr(hash_index)} AS {name}"
            for hash_index, name in enumerate(config.columns)
        ),
    )


def assign_candidate_buckets(
    fingerprints: Snapshot, config: SimHashConfig
) -> DataFrame:
    """Map `(node, length, fingerprint...)` to `(bucket, node, fingerprint...)` so that neighbours share a bucket.

    In buckets within the size limit, a row is kept only if it is close to another row in the bucket.
    A bucket that is still oversized after all splits holds a cluster of similar rows and is kept unfiltered.
    """
    max_bucket_rows = TILE_ROWS(fingerprints.df.sparkSession)
    sample_fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / max_bucket_rows)
    bucketed_df, sample_df = (
        _assign_initial_buckets(df, config)
        for df in (fingerprints.df, fingerprints.df.sample(sample_fraction, seed=1))
    )
    bounded_dfs, oversized_dfs = [], []
    for depth in range(1, config.agreeing + 1):
        if depth > 1:
            bucketed_df, sample_df = (
                _split_buckets(df, config, depth) for df in (bucketed_df, sample_df)
            )
        hot_buckets = snapshot(
            sample_df.groupBy("bucket")
            .count()
            .where(f"count > {sample_fraction * max_bucket_rows}")
            .drop("count")
        )
        if not hot_buckets.rows:
            bounded_dfs.append(bucketed_df)
            break
        bounded_dfs.append(
            lookup_join(bucketed_df, {"bucket": hot_buckets}, "left_anti")
        )
        bucketed_df, sample_df = (
            lookup_join(df, {"bucket": hot_buckets}, "left_semi")
            for df in (bucketed_df, sample_df)
        )
    else:
        oversized_dfs.append(bucketed_df.drop("block"))

    def run_filter_pass(start_block: int) -> DataFrame:
        pass_df = reduce(DataFrame.unionByName, bounded_dfs).drop("block")
        pass_df = pass_df.where(
            f"{_FIRST_BLOCK_EXPR} BETWEEN {start_block} AND {start_block + _BLOCKS_PER_PASS - 1}"
        )
        num_partitions = get_task_count(
            pass_df.sparkSession, fingerprints.rows * _BLOCKS_PER_PASS
        )
        return snapshot(
            _filter_neighbour_candidates(
                pass_df.repartition(num_partitions, "bucket"), config
            )
        ).df

    # Process a few blocks per pass to bound the shuffle size.
    start_blocks = range(0, config.blocks - config.agreeing + 1, _BLOCKS_PER_PASS)
    return reduce(
        DataFrame.unionByName, [*map(run_filter_pass, start_blocks), *oversized_dfs]
    )


def _filter_neighbour_candidates(df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Keep the rows of size-bounded buckets that may be neighbours of a different node in the same bucket.

    Buckets grow with the table, so this avoids an all-pairs comparison. Each bucket is collected into
    arrays and sorted by each later block, so rows that match on that block form a contiguous run. A row
    is compared with an adjacent row first, and with the rest of its run only if that row is not close.
    """
    columns = ["node", *config.columns]

    def in_same_run(position: str) -> str:
        return (
            f"shiftright(coalesce(get(keys, {position}), -1L) ^ key, {_ROW_BITS}) = 0"
        )

    def get_row_index(position: str) -> str:
        return f"int(get(keys, {position}) & {2**_ROW_BITS - 1})"

    def is_candidate(row_index: str) -> str:
        hamming_distance = " + ".join(
            f"bit_count({name} ^ get(all_{name}, {row_index}))"
            for name in config.columns
        )
        return f"({hamming_distance} <= {config.radius} AND node <> get(all_node, {row_index}))"

    def get_run_bound(sign: str, default: str) -> str:
        cases = (
            f"WHEN NOT {in_same_run(f'place {sign} {step}')} THEN place {sign} {step - 1}"
            for step in _RUN_STEPS
        )
        return f"CASE {' '.join(cases)} ELSE {default} END"

    run_positions = f"sequence(greatest({get_run_bound('-', '0')}, 0), {get_run_bound('+', 'size(keys) - 1')})"
    adjacent_position = f"IF({in_same_run('place - 1')}, place - 1, place + 1)"
    run_has_more_rows = f"IF({in_same_run('place - 1')}, {in_same_run('place - 2')} OR {in_same_run('place + 1')}, {in_same_run('place + 2')})"
    buckets_df = df.groupBy("bucket").agg(
        *(F.expr(f"collect_list({name}) AS all_{name}") for name in columns)
    )
    return (
        _sort_by_later_blocks(buckets_df.where("size(all_node) > 1"), config)
        # With plain `posexplode`, Spark infers a filter for empty arrays that sorts every array a second time.
        .selectExpr("*", "posexplode_outer(keys) AS (place, key)")
        .where(f"{in_same_run('place - 1')} OR {in_same_run('place + 1')}")
        # Use a generator so these expressions are evaluated once rather than inlined into later filters.
        .selectExpr(
            "*",
            f"inline(array(struct({get_row_index('place')} AS at, {get_row_index(adjacent_position)} AS beside)))",
        )
        .selectExpr("*", *(f"get(all_{name}, at) AS {name}" for name in columns))
        .selectExpr(
            "*",
            f"explode(IF({is_candidate('beside')}, array(-1), IF({run_has_more_rows}, {run_positions}, NULL))) AS other",
        )
        .where(
            f"IF(other < 0, true, {in_same_run('other')} AND {is_candidate(get_row_index('other'))})"
        )
        .select("bucket", *columns)
        .distinct()
    )


def _sort_by_later_blocks(buckets_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Emit each collected bucket once per later block, with sorted `keys` that pack block bits above the row index.

    A bucket that needs no further block match, or was already split by one, is emitted once with no block bits.
    """
    is_final = "bucket < 0" if config.agreeing > 1 else "true"
    later_blocks = f"IF({is_final}, array(0), sequence({_FIRST_BLOCK_EXPR} + 1, {config.blocks - 1}))"
    masks = [2**stop - 2**start for start, stop in pairwise(_BLOCK_STARTS)]
    shifted_blocks = [
        f"shiftleft(bits & {mask}L, {_HASH_BITS - mask.bit_length()})" for mask in masks
    ]
    cases = (
        f"WHEN {block} THEN transform(all_{name}, (bits, number) -> {block_bits} | number)"
        for block, (name, block_bits) in enumerate(
            product(config.columns, shifted_blocks)
        )
        if block
    )
    keys_expr = f"sort_array(CASE block {' '.join(cases)} ELSE sequence(0L, size(all_node) - 1) END) AS keys"
    return buckets_df.selectExpr("*", f"explode({later_blocks}) AS block").selectExpr(
        *buckets_df.columns, keys_expr
    )


def _fill_lanes(width: int, value: int = 1) -> str:
    """Return a SQL long literal with `value` repeated in each `width`-bit lane."""
    return f"{sum(value << shift for shift in range(0, _HASH_BITS, width))}L"


def _extract_simhash_block(simhash: str, block: int | str) -> str:
    """Return a SQL expression that extracts one block from a SimHash."""
    masks = [2 ** (stop - start) - 1 for start, stop in pairwise(_BLOCK_STARTS)]
    return f"(shiftright({simhash}, get(array{_BLOCK_STARTS}, {block})) & get(array{tuple(masks)}, {block}))"


def _extract_fingerprint_block(config: SimHashConfig) -> str:
    """Return a SQL expression that extracts the fingerprint block indexed by the `block` column."""
    cases = (
        f"WHEN block < {count * _BLOCKS_PER_HASH} THEN {name}"
        for count, name in enumerate(config.columns, 1)
    )
    return _extract_simhash_block(
        f"CASE {' '.join(cases)} ELSE 0 END", f"block % {_BLOCKS_PER_HASH}"
    )


def _assign_initial_buckets(df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Emit one bucketed row per block that has enough later blocks to reach the required match count."""
    # Multiples of the golden ratio spread the length bin boundaries evenly.
    length_bin = "bigint(scale + block * 0.618034D)"
    bucket_expr = f"nvl(shiftleft(shiftleft({length_bin}, {_MOST_BLOCK_BITS}) | {_extract_fingerprint_block(config)}, {_FIRST_BLOCK_BITS}), 0)"
    non_null_exprs = [f"nvl({name}, 0) AS {name}" for name in ("node", *config.columns)]
    return (
        df.selectExpr(*non_null_exprs, f"log({config.length_span}D, length) AS scale")
        .selectExpr(
            "*", f"explode(sequence(0, {config.blocks - config.agreeing})) AS block"
        )
        .selectExpr(
            f"{bucket_expr} | block AS bucket", "node", *config.columns, "block"
        )
    )


def _split_buckets(
    bucketed_df: DataFrame, config: SimHashConfig, depth: int
) -> DataFrame:
    """Split buckets by emitting one row per later block that could be the matching block at this depth."""
    later_blocks = f"explode(sequence(previous + 1, {config.blocks - 1 - config.agreeing + depth})) AS block"
    bucket_expr = f"shiftleft(xxhash64(bucket, block, {_extract_fingerprint_block(config)}), {_FIRST_BLOCK_BITS}) | {_FIRST_BLOCK_EXPR}"
    exploded_df = bucketed_df.withColumnRenamed("block", "previous").selectExpr(
        "*", later_blocks
    )
    return exploded_df.selectExpr(
        f"{bucket_expr} | shiftleft(1L, 63) AS bucket", "node", *config.columns, "block"
    )
