"""Tests that searches with in-place state return the same values as searches that shuffle their state."""

import time
from contextlib import suppress
from pathlib import Path

from graphsets.operators.reach import MIN_HOPS_RULE, build_forward_network
from graphsets.plans import network as network_module
from tests.support import (
    IN_PLACE_CONF,
    assert_rows_equal,
    make_edges_df,
    random_edges,
    collect_rows,
    settings,
)


def hops_from_zero(edges_df):
    with build_forward_network(edges_df, in_place=True) as network:
        return network.settle(
            network.seed("0L AS hops", where="node = 0"), MIN_HOPS_RULE
        ).df


def test_in_place_search_matches_default_with_hubs_self_loops_and_nulls(
    spark, as_if_large
):
    edges_df = make_edges_df(
        spark,
        [
            *random_edges(1),
            (99, 99, 1.0),
            (None, 3, 1.0),
            *((7, n, 1.0) for n in range(40, 99)),
        ],
    )
    expected = collect_rows(hops_from_zero(edges_df))
    with settings(spark, IN_PLACE_CONF):
        assert_rows_equal(hops_from_zero(edges_df), expected)


def test_search_pass_recovers_from_cache_eviction(spark, monkeypatch):
    original_saved_state = network_module.saved_state

    def saved_state_after_eviction(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_saved_state(*args)

    monkeypatch.setattr(network_module, "saved_state", saved_state_after_eviction)
    chain_df = spark.range(4).selectExpr("id AS src", "id + 1 AS dst")
    assert_rows_equal(
        hops_from_zero(chain_df), [(node, node, False) for node in range(5)]
    )


def test_search_releases_cache_and_retains_only_link_shuffle_files(spark):
    jsc = spark.sparkContext._jsc
    disk_block_manager = jsc.sc().env().blockManager().diskBlockManager()

    def get_large_shuffle_ids() -> set[str]:
        shuffle_ids = set()
        for path in (
            path
            for local_dir in disk_block_manager.localDirsString()
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                if path.stat().st_size > 2000:
                    shuffle_ids.add(path.name.split("_")[1])
        return shuffle_ids

    initial_shuffle_ids = get_large_shuffle_ids()
    initial_rdd_ids = set(jsc.getPersistentRDDs())
    with settings(spark, IN_PLACE_CONF):
        assert (
            hops_from_zero(
                spark.range(1, 20_000).selectExpr("id DIV 10 AS src", "id AS dst")
            ).count()
            == 20_000
        )
    deadline = time.monotonic() + 10
    while (
        len(get_large_shuffle_ids() - initial_shuffle_ids) > 1
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert (
        len(get_large_shuffle_ids() - initial_shuffle_ids) <= 1
        and set(jsc.getPersistentRDDs()) <= initial_rdd_ids
    )
