"""Test the generic operators against brute-force implementations, with hot keys, ties and nulls."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from blotter.functions.times import utc
from blotter.operators import bloom
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup, semi_join
from blotter.operators.ordered import (
    GroupSum,
    NextValue,
    OrderedGroups,
    PreviousNonNull,
    SumAfter,
    SumBefore,
)
from blotter.operators.quantiles import exact_percentiles, count_frequencies
from blotter.operators.sampling import stratified_sample
from blotter.operators.slices import DEFAULT_MIN_SLICE_ROWS, SlicePartitioner
from blotter.operators.temporal import join_as_of, prefilter_since
from tests.builders import frame
from tests.comparing import assert_same_rows, collect_tuples, values

SKEWED_KEYS = ["hot"] * 8 + [None] * 4 + ["", "rare"]


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


def test_ordered_scans_match_brute_force(session):
    rng = Random(1)
    amounts = [None] * 12 + [-5, 0, 7]
    rows = [
        (rng.choice(SKEWED_KEYS), position, rng.choice(amounts))
        for position in range(200)
    ]
    df = frame(
        session, "key string, place int, amount int", rng.sample(rows, len(rows))
    )
    amount_col = F.col("amount")
    scanned = OrderedGroups.of(df, ["key"], ["place"]).scan(
        previous=PreviousNonNull(amount_col),
        following=NextValue(F.col("place")),
        before=SumBefore(amount_col),
        after=SumAfter(amount_col),
        whole=GroupSum(amount_col),
    )

    expected = []
    for key, group in group_by_key(rows).items():
        for position, amount in group:
            earlier = [n for pos, n in group if pos < position and n is not None]
            later = [n for pos, n in group if pos > position and n is not None]
            non_null = [n for _, n in group if n is not None]
            next_position = min(
                (pos for pos, _ in group if pos > position), default=None
            )
            neighbours = (earlier[-1] if earlier else None, next_position)
            sums = (sum(earlier), sum(later), sum(non_null) if non_null else None)
            expected.append((key, position, amount, *neighbours, *sums))
    assert_same_rows(scanned.rows, expected)


def test_slice_partitioner_splits_only_the_hot_key(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(600_000).select(key.alias("key"), F.lit(0).alias("instant"), "id")
    partitioner = SlicePartitioner(df, ["key"], ["instant", "id"])
    slice_sizes = collect_tuples(
        df.groupBy("key", partitioner.number().alias("slice")).count()
    )
    assert max(size for *_, size in slice_sizes) < 2 * DEFAULT_MIN_SLICE_ROWS
    assert {slice_id for key, slice_id, _ in slice_sizes if key != -1} == {0}
    assert not partitioner.has_hot_ties


def test_heavily_duplicated_rows_are_deduplicated_before_windowing(spark):
    df = spark.range(200_000).selectExpr("'hot' AS key", "least(id, 9) AS n")
    assert OrderedGroups.of(df, ["key"], ["n"]).ignoring_copies().rows.count() == 10


def test_as_of_join_matches_range_join(session):
    rng = Random(2)
    timestamps = [utc(2026, 1, 1) + timedelta(hours=n) for n in range(30)]
    facts = [
        (n, rng.choice(SKEWED_KEYS), rng.choice([None, *timestamps]))
        for n in range(300)
    ]
    versions = [("hot", "undated", None, timestamps[0])]
    for key in ("hot", None, ""):
        starts = sorted(rng.choices(timestamps[2:25], k=9))
        intervals = zip(starts, [*starts[1:], None])
        versions += [
            (key, f"{key}{n}", *bounds) for n, bounds in enumerate(intervals) if n != 4
        ]

    joined_df = join_as_of(
        frame(session, "id int, key string, at timestamp", facts),
        frame(
            session,
            "key string, v string, valid_from timestamp, valid_to timestamp",
            versions,
        ),
        ["key"],
        time="at",
        fact_id="id",
    )

    def get_versions_at(key, ts) -> list:
        candidates = [
            row for row in versions if None not in (key, ts, row[2]) and row[0] == key
        ]
        return [
            name
            for _, name, start, end in candidates
            if start <= ts and (not end or ts < end)
        ]

    expected = [
        (n, name) for n, key, ts in facts for name in get_versions_at(key, ts) or [None]
    ]
    assert_same_rows(joined_df.select("id", "v"), expected)


def test_percentiles_are_exact(session):
    rng = Random(3)
    rows = [
        (rng.choice(SKEWED_KEYS), rng.choice([None, *range(40)])) for _ in range(300)
    ]
    frequencies_df = count_frequencies(
        frame(session, "key string, n int", rows), ["key"], "n"
    )
    percentiles = {"median": 50, "tail": 95, "top": 100}

    expected = []
    for key, group in group_by_key(rows).items():
        sorted_values = sorted(n for (n,) in group if n is not None)
        ranks = (
            math.ceil(percent * len(sorted_values) / 100)
            for percent in percentiles.values()
        )
        expected.append(
            (key, len(sorted_values), *(sorted_values[rank - 1] for rank in ranks))
        )
    assert_same_rows(
        exact_percentiles(frequencies_df, ["key"], "n", percentiles), expected
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = Random(4).sample(range(200), 200)
    hub = [(999, spoke) for spoke in range(300, 400)]
    edges = [
        *zip(chain, chain[1:]),
        *hub,
        (500, 501),
        (501, 502),
        (502, 500),
        (7, 7),
        (600, None),
    ]
    components_df = connected_components(frame(spark, "a int, b int", edges), "a", "b")
    assert dict(collect_tuples(components_df)) == {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([999, *range(301, 400)], 300),
        **dict.fromkeys([501, 502], 500),
    }


def test_null_join_key_matches_null_but_not_empty_string(spark):
    df = frame(spark, "key string", [(None,), ("",), ("a",)])
    lookup_df = frame(
        spark, "key string, label string", [(None, "none"), ("a", "first")]
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"]), [(None, "none"), ("", None), ("a", "first")]
    )
    assert_same_rows(
        semi_join(df, lookup_df.union(lookup_df).select("key")), [(None,), ("a",)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = bloom.build_filter(spark.range(50_000), "id")
    matched_df = bloom.probe_filter(
        spark.range(100_000), bloom_filter, "id", "seen"
    ).where("seen")
    assert matched_df.where("id < 50000").count() == 50_000
    assert matched_df.where("id >= 50000").count() < 250


def test_undersized_bloom_prefilter_adds_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    df = spark.range(20_000).select(
        F.nullif("id", F.lit(0)).alias("id"), F.lit(1).alias("block")
    )
    keys_df = df.where("id IS NULL OR id < 1000").select("id")
    default_matches = set(values(bloom.bloom_prefilter(df, keys_df), "id"))
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BLOCKS", 8)
    undersized_matches = set(values(bloom.bloom_prefilter(df, keys_df), "id"))
    assert {None, *range(1, 1000)} <= default_matches & undersized_matches
    assert len(default_matches) < 1200 < len(undersized_matches)


def test_prefilter_since_drops_old_rows_despite_some_early_start_times(spark):
    id_col = F.col("id")
    df = spark.range(40_000).select(
        F.nullif(id_col % 400, F.lit(0)).alias("key"),
        F.timestamp_seconds(F.nullif(F.floor(id_col / 400), F.lit(0))).alias("time"),
    )
    start = F.timestamp_seconds(F.when(id_col > 2, 90).when(id_col < 2, 10))
    starts_df = spark.range(400).select(
        F.nullif(id_col, F.lit(0)).alias("key"), start.alias("start")
    )
    required_df = (
        lookup(df, starts_df, ["key"])
        .where("start IS NULL OR time >= start")
        .drop("start")
    )
    filtered_df = prefilter_since(df, F.col("time"), starts_df, "start")
    assert (
        required_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.count() < 1.2 * required_df.count()
    )
    assert prefilter_since(df, F.col("time"), starts_df.limit(0), "start").isEmpty()


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark):
    df = spark.range(3000).select(
        "id", F.when(F.col("id") >= 3, F.col("id") % 2).alias("kind")
    )

    def draw(source_df, seed=0):
        def sample_size(n):
            return F.least(n, F.lit(40))

        return set(
            collect_tuples(
                stratified_sample(source_df, ["kind"], "id", sample_size, seed),
                ["kind", "id"],
            )
        )

    sample = draw(df)
    assert Counter(kind for kind, _ in sample) == {None: 3, 0: 40, 1: 40}
    assert draw(df.repartition(5).sortWithinPartitions(F.desc("id"))) == sample
    assert draw(df, seed=1) != sample
