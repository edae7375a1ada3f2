"""Null-safe joins, with salted variants for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import shuffle_partitions

_MAX_LITERALS = 2000
# With 1 in 64 rows sampled, a key needs about 1,000 rows to be treated as hot.
_SAMPLE_ONE_IN = 64
_HOT_SAMPLES = 16
_MAX_HOT_KEYS = 1000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key, using null-safe equality.

    `extra_condition` is added to the join condition. No join strategy is forced: Spark broadcasts
    `lookup_df` only if it is small enough. Otherwise each side gets its own shuffle, the plan shape
    that adaptive query execution (AQE) needs to split skewed partitions. Consecutive lookups on the
    same keys share a shuffle and lose that optimization, so combine their lookup tables first.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if extra_condition is not None:
        conditions.append(extra_condition)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Run a `lookup` with every key salted across all tasks, regardless of session settings.

    The salt is a hash of `salt_by`, which should vary within a key. Rows of `lookup_df` are
    replicated only for the salts that occur with their key, so rare keys need little or no
    replication and hot keys need not be known in advance. The key columns of `df` are read twice.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn("_salt", salt)
    replicated_df = lookup(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys, "inner"
    )
    return lookup(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def skew_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join like `salted_lookup`, but salt only the hot keys so that each side is shuffled once.

    Eagerly samples `df` to detect hot keys, so pass a materialized table or a projection of one.
    The result does not depend on the sample.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    sample_df = df.where(F.pmod(F.hash(*keys, salt_by), F.lit(_SAMPLE_ONE_IN)) == 0)
    hot_keys_df = (
        sample_df.groupBy(key_hash.alias("key"))
        .count()
        .where(F.col("count") >= _HOT_SAMPLES)
    )
    hot_hashes = [
        row.key for row in hot_keys_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]
    if not hot_hashes:
        return lookup(df, lookup_df, keys, how)

    salt = F.when(
        key_hash.isin(hot_hashes), F.pmod(F.xxhash64(salt_by), F.lit(num_salts))
    ).otherwise(0)
    lookup_key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    max_salt = F.when(lookup_key_hash.isin(hot_hashes), num_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return lookup(
        df.withColumn("_salt", salt), replicated_df, [*keys, "_salt"], how
    ).drop("_salt")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have a null-safe match on all columns of `keys_df`."""
    return lookup(df, keys_df.distinct(), keys_df.columns, "left_semi")


def partition_filter(partition_col: Column, values_df: DataFrame) -> Column:
    """Build a partition pruning predicate from the single column of `values_df`.

    The predicate is always true if there are too many values to inline as literals, so it must be
    followed by an exact filter.
    """
    # Collect values as strings because Spark supports dates outside Python's range.
    ((_, data_type),) = values_df.dtypes
    strings_df = (
        values_df.distinct().toDF("value").select(F.col("value").cast("string"))
    )
    values = [value for (value,) in strings_df.take(_MAX_LITERALS + 1)]
    if len(values) > _MAX_LITERALS:
        return F.lit(True)
    predicate = partition_col.isin(
        [F.lit(value).cast(data_type) for value in values if value is not None]
    )
    return predicate | partition_col.isNull() if None in values else predicate
