"""Type 2 history: building versions from events, and finding the version in force at a time.

A version is in force on the half-open interval [valid_from, valid_to). A null end is open; a
version with a null start is never in force.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.bloom import bloom_prefilter
from blotter.operators.ordered import NextValue, OrderedGroups, PreviousNonNull
from blotter.operators.slices import SLICE_COLUMN, SlicePartitioner

_LAST_MICROSECOND = 2**63 - 1
# The quantiles of the keys' starts at which `screen_since` cuts time into periods.
_PERIOD_QUANTILES = [1 / 64, 1 / 16, 1 / 4]


def filter_state_changes(events: OrderedGroups, state: Column) -> OrderedGroups:
    """Keep each key's first event and every event whose state differs from the one before."""
    boxed = F.struct(state.alias("state"))
    compared = events.ignoring_copies().scan(_state_before=PreviousNonNull(boxed))
    return compared.where(~boxed.eqNullSafe(F.col("_state_before"))).drop(
        "_state_before"
    )


def to_validity_intervals(changes: OrderedGroups, time: str) -> DataFrame:
    """Turn changes into versions: add valid_from, valid_to and current_flag."""
    rows = changes.scan(_next=NextValue(F.struct(time))).rows
    valid_to = F.col("_next")[time]
    interval = {
        "valid_from": F.col(time),
        "valid_to": valid_to,
        "current_flag": valid_to.isNull(),
    }
    return rows.withColumns(interval).drop("_next")


def as_of(versions: DataFrame, instant: datetime | Column) -> DataFrame:
    """The versions in force at `instant`: at most one per key."""
    return versions.where(
        _is_effective_at(F.col("valid_from"), F.col("valid_to"), F.lit(instant))
    )


def filter_effective_versions(versions: DataFrame) -> DataFrame:
    """The versions without the undated and the zero-length ones."""
    return as_of(versions, F.col("valid_from"))


def max_timestamp() -> Column:
    """The last instant there is."""
    return F.timestamp_micros(F.lit(_LAST_MICROSECOND))


def end_of_version() -> Column:
    """`valid_to`, or `end_of_time` for a version that is open."""
    return F.coalesce("valid_to", max_timestamp())


def prefilter_since(
    rows: DataFrame, time: Column, starts: DataFrame, start: str
) -> DataFrame:
    """Keep all rows whose `time` is not before their key's start, and few others, with no shuffle.

    `starts` is a stored table of keys and their `start`; a null one wants all rows of its key. A
    screen by key alone drops nothing once most keys have a recent start, and one by time alone
    nothing once a single start is old. So rows are screened by key and period together.
    """
    (cuts,) = starts.agg(
        F.percentile_approx(F.unix_micros(start), _PERIOD_QUANTILES, 1000)
    ).first()
    cuts = sorted(set(cuts or ()))

    def period(instant: Column) -> Column:
        passed = (F.when(F.unix_micros(instant) >= cut, 1).otherwise(0) for cut in cuts)
        return sum(passed, F.lit(0))

    periods = F.explode(F.sequence(period(F.col(start)), F.lit(len(cuts))))
    wanted = starts.withColumn("_period", periods).drop(start)
    return bloom_prefilter(rows.withColumn("_period", period(time)), wanted).drop(
        "_period"
    )


def lookup_versions_as_of(
    facts: DataFrame,
    histories: Mapping[str, DataFrame],
    keys: Sequence[str],
    time: str,
    fact_id: str,
) -> DataFrame:
    """Add one struct per named history: the version in force at each fact's `time`, or null.

    A range join would compare every fact of a key with every version of it. Here facts and
    versions are sorted into one timeline and each fact takes the last version before it, so the
    work is linear and takes one shuffle. A hot key's timeline is cut into slices, and a version is
    copied into each slice that it reaches, which adds one row per cut. `fact_id` spreads facts that
    share an instant. Null keys match nothing. All inputs are read more than once.
    """
    # A version has no `_fact`, so it sorts ahead of the facts of its own first instant.
    order = [time, "_fact"]
    moments = facts.withColumn("_fact", F.xxhash64(fact_id))
    starts = _union_by_name(
        *(
            _version_start_rows(versions, name, keys, time)
            for name, versions in histories.items()
        )
    )

    slicing = SlicePartitioner(_union_by_name(moments, starts), keys, order)
    reached = F.sequence(slicing.number(), slicing.number(**{time: F.col("_end")}))
    # Once a fact has its slice, its hash would only add bytes to the shuffle.
    placed = moments.withColumn(SLICE_COLUMN, slicing.number()).withColumn(
        "_fact", F.lit(0)
    )
    timeline = _union_by_name(
        placed, starts.withColumn(SLICE_COLUMN, F.explode(reached))
    )
    # Keys often begin alike; a leading hash lets the sort tell them apart without reading them.
    in_slice = Window.partitionBy(F.hash(*keys, SLICE_COLUMN), *keys, SLICE_COLUMN)
    rows = timeline.withColumns(
        {name: PreviousNonNull(F.col(name)).over(in_slice, order) for name in histories}
    )

    def unless_ended(name: str) -> Column:
        last = F.col(name)
        in_force = _is_effective_at(last["valid_from"], last["valid_to"], F.col(time))
        return F.when(in_force, last).alias(name)

    return rows.where(F.isnotnull("_fact")).select(
        *facts.columns, *map(unless_ended, histories)
    )


def join_as_of(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, fact_id: str
) -> DataFrame:
    """Give each fact the columns of its key's version in force at `time`; see `find_versions`."""
    found = lookup_versions_as_of(facts, {"_version": versions}, keys, time, fact_id)
    return found.select(*facts.columns, "_version.*")


def _is_effective_at(start: Column, end: Column, instant: Column) -> Column:
    return (start <= instant) & (end.isNull() | (end > instant))


def _version_start_rows(
    versions: DataFrame, name: str, keys: Sequence[str], time: str
) -> DataFrame:
    """The timeline rows of a history: each version, as the struct `name`, at its first instant."""
    return filter_effective_versions(versions.dropna(subset=list(keys))).select(
        *keys,
        F.col("valid_from").alias(time),
        F.lit(None).cast("bigint").alias("_fact"),
        end_of_version().alias("_end"),
        F.struct(*(column for column in versions.columns if column not in keys)).alias(
            name
        ),
    )


def _union_by_name(*frames: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)
