"""Merge-on-read Parquet tables that apply small changes without a rewrite.

Rewriting partitions in place costs as much as their size, and loses rows if it fails halfway. A
journal instead appends each change as a new entry: a Parquet folder of insertions and
retractions. An entry becomes visible only once Spark has committed its write, so a failure at
any point leaves the table unchanged. Only one writer at a time is supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.decimals import null_to_zero
from blotter.operators.bloom import BloomSplitter, bloom_prefilter
from blotter.operators.joins import partition_filter, lookup, semi_join, salted_lookup
from blotter.operators.ranking import SortOrder, first_per_key, top_per_key
from blotter.operators.totals import (
    SIGN_COLUMN,
    IncrementalTotals,
    as_insertions,
    as_retractions,
)
from blotter.sources.entries import BALANCE, ENTRY, EntryStore, Position
from blotter.sources.files import size_of
from blotter.sources.schemas import SchemaHistory
from blotter.sources.scratch import materialize, temporary_steps
from blotter.sources.tables import IncompleteTableError, Warehouse, replace_folder

# Journals contain retractions, so they are stored apart from tables readable as plain Parquet.
JOURNALS_DIR = "_journals"

# Above this size, a key lookup first prunes the scan to the files that contain those keys.
PREFILTER_BYTES_SETTING = "spark.blotter.screenAboveBytes"
DEFAULT_PREFILTER_BYTES = 2**30
# Up to this size, shuffling a table costs less than the jobs that build a Bloom filter.
_SMALL_BYTES = 2**22
# Up to this fraction of retracted rows, a second scan costs less than shuffling all the others.
_MAX_REVERSAL_RATIO = 0.2

# Compaction rewrites the table, so it waits until new entries have grown it by this fraction.
_MAX_BALANCE_GROWTH_RATIO = 0.1
_POSTED, _DATE = "_posted", "filed_under"


def entries_of(warehouse: Warehouse, name: str) -> EntryStore:
    """Return the entry store for a table's journal in the warehouse."""
    return EntryStore(warehouse.spark, warehouse.path(f"{JOURNALS_DIR}/{name}"))


class JournalTable:
    """A merge-on-read table whose rows are replaced by `keys`; key matching is null-safe.

    If `dated_by` is set, entries are partitioned by that date expression, which applies to both
    rows and their retractions. Once a read spans `balance_after` folders and the table has grown
    by 10%, the current rows are compacted into a snapshot (`BALANCE`) that later reads start from.
    """

    def __init__(
        self,
        entry_store: EntryStore,
        keys: Sequence[str],
        dated_by: Column | None = None,
        balance_after: int = 24,
    ) -> None:
        self.spark = entry_store.spark
        self.entries = entry_store
        self.keys = list(keys)
        self._dated_by = dated_by
        self._balance_after = balance_after
        self._size_of = cache(partial(size_of, self.spark))
        self._schemas: dict[str, StructType] = {}

    def position(self) -> Position:
        """Return the position of the latest entry, or an empty position if there is none."""
        return self.entries.last()

    def read(
        self,
        at: Position | None = None,
        matching: DataFrame | None = None,
        dates: DataFrame | None = None,
    ) -> DataFrame:
        """Read the rows as of `at` (default: latest), optionally only for the keys in `matching`.

        A date-partitioned journal scans only the partitions of those keys, or else of `dates`. A
        large unpartitioned one scans its key columns first, then reads only files with a match.
        """
        folders = self.entries.standing(at)
        if matching is not None and self._dated_by is not None:
            dates = matching.select(self._dated_by)
        date_filter = (
            F.lit(True) if dates is None else partition_filter(F.col(_DATE), dates)
        )
        df = self._scan(folders, date_filter)
        if matching is not None:
            if self._dated_by is None and self._is_large():
                df = self._files_with(folders, matching)
            df = self.screened(df, matching)
        insertions = df.where(F.col(SIGN_COLUMN) > 0)
        if len(folders) > 1:
            retractions = self._scan(folders[1:], date_filter).where(
                F.col(SIGN_COLUMN) < 0
            )
            if matching is None and not self.is_small():
                insertions = self._all_standing(insertions, retractions)
            else:
                insertions = self._standing(
                    insertions, retractions.select(*self.keys, _POSTED), matching
                )
        elif matching is not None:
            insertions = self._restricted(insertions, matching)
        return insertions.drop(SIGN_COLUMN, _POSTED)

    def read_through(
        self, prefilter: Callable[[DataFrame], DataFrame], at: Position | None = None
    ) -> DataFrame:
        """Read with `prefilter` applied before any shuffle. Small tables are not filtered."""
        if self.is_small():
            return self.read(at)
        folders = self.entries.standing(at)
        insertions = prefilter(
            self._scan(folders, F.lit(True)).where(F.col(SIGN_COLUMN) > 0)
        )
        if len(folders) > 1:
            retractions = self._scan(folders[1:], F.lit(True)).where(
                F.col(SIGN_COLUMN) < 0
            )
            if not retractions.isEmpty():
                insertions = self._standing(insertions, retractions, None)
        return insertions.drop(SIGN_COLUMN, _POSTED)

    def read_beside(
        self, previous_position: Position, column: str, output_col: str
    ) -> DataFrame:
        """Read the current rows, adding `column` as of `previous_position` as `output_col`.

        The value is null for keys that did not exist then. The table must have one row per key, so
        a key not retracted since then is either unchanged or newly inserted, and needs no join.
        """
        previous_df = self.read(previous_position)
        changes = self.changes(previous_position, self.position())
        splitter = BloomSplitter(
            changes.where(F.col(SIGN_COLUMN) < 0).select(*self.keys)
        )
        old_df = previous_df.withColumn(output_col, F.col(column))
        new_df = changes.drop(SIGN_COLUMN)
        unretracted_df = splitter.others(
            old_df.unionByName(new_df, allowMissingColumns=True)
        )
        candidates = splitter.likely(self._scan(self.entries.standing(), F.lit(True)))
        current_df = self._standing(
            candidates.where(F.col(SIGN_COLUMN) > 0),
            candidates.where(F.col(SIGN_COLUMN) < 0),
            None,
        )
        joined_df = lookup(
            current_df,
            splitter.likely(old_df).select(*self.keys, output_col),
            self.keys,
        )
        return joined_df.drop(SIGN_COLUMN, _POSTED).unionByName(unretracted_df)

    def screened(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prefilter this table's rows with a Bloom filter on `keys_df`, unless it is small."""
        return df if self.is_small() else bloom_prefilter(df, keys_df)

    def is_small(self) -> bool:
        """Return whether the table is too small to benefit from prefiltering."""
        return self._bytes() <= _SMALL_BYTES and not self._is_large()

    def changes(self, start_position: Position, end_position: Position) -> DataFrame:
        """Return the insertions and retractions written between two positions."""
        folders = self.entries.between(start_position, end_position)
        if not folders:
            return as_insertions(self.read(end_position).where(F.lit(False)))
        return self._scan(folders, F.lit(True)).drop(_POSTED)

    def post(self, changes: DataFrame, position: Position | None = None) -> None:
        """Append signed rows as an entry. A retraction removes its key's earlier-entry rows."""
        last_position = self.position()
        position = position or self.entries.following()
        if sum(position) <= sum(last_position):
            raise ValueError(
                f"position {position} does not follow {last_position} in {self.entries.path}"
            )
        self._write(ENTRY, position, changes)
        self.entries.written(position)
        final_position = self.entries.last_final()
        if final_position and self._is_balance_due(final_position):
            self._write(
                BALANCE, final_position, as_insertions(self.read(final_position))
            )

    @temporary_steps()
    def insert_new(self, df: DataFrame, position: Position | None = None) -> None:
        """Deduplicate `df` and insert the rows that are not already in the table."""
        if not self.is_small():
            # Materialize the input because the key lookup reads it several times.
            df = materialize(df)
        combined_df = self._beside_held(df, df.select(*self.keys))
        deduplicated_df = combined_df.groupBy(*df.columns).agg(
            F.min(SIGN_COLUMN).alias(SIGN_COLUMN)
        )
        self.post(deduplicated_df.where(F.col(SIGN_COLUMN) > 0), position)

    @temporary_steps()
    def upsert(self, df: DataFrame, order_by: SortOrder) -> None:
        """Upsert `df`, keeping the existing or new row that ranks first per key by `order_by`."""
        self.post(self.upsert_changes(df, order_by))

    def upsert_changes(self, df: DataFrame, order_by: SortOrder) -> DataFrame:
        """Compute the insertions and retractions that `upsert` writes.

        A replaced row is retracted with all its columns, so derived tables can undo its effect.
        Full rows are shuffled only for existing or duplicate keys; all others go straight to the
        writer in their input order. `df` is read more than once.
        """
        conflicting_keys = materialize(self._contested(df))
        splitter = BloomSplitter(conflicting_keys)
        if self.position():
            combined_df = self._beside_held(splitter.likely(df), conflicting_keys)
            candidates = top_per_key(
                combined_df, self.keys, [SIGN_COLUMN, *order_by], 2, "_rank"
            )
            row_number = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(*order_by, SIGN_COLUMN)
            )
            is_change = F.col("_wins") == (F.col(SIGN_COLUMN) > 0)
            resolved_df = (
                candidates.withColumn("_wins", row_number == 1)
                .where(is_change)
                .drop("_rank", "_wins")
            )
        else:
            resolved_df = as_insertions(
                first_per_key(splitter.likely(df), self.keys, order_by)
            )
        return resolved_df.unionByName(
            as_insertions(splitter.others(df)), allowMissingColumns=True
        )

    def replace(
        self, keys: DataFrame, df: DataFrame, position: Position | None = None
    ) -> None:
        """Delete all rows for the given `keys` and insert `df`, in a single entry."""
        changes = as_insertions(df)
        if self.position():
            changes = changes.unionByName(
                as_retractions(keys), allowMissingColumns=True
            )
        self.post(changes, position)

    @temporary_steps()
    def accumulate(
        self, totals: IncrementalTotals, delta_df: DataFrame, position: Position
    ) -> None:
        """Add `delta_df` to the stored `totals`, computing it once and reading only its groups."""
        existing_df = delta_df.where(F.lit(False))
        if self.position():
            delta_df = materialize(delta_df)
            existing_df = self.read(matching=delta_df.select(*totals.keys))
        self.post(totals.changes(existing_df, delta_df), position)

    def _contested(self, df: DataFrame) -> DataFrame:
        """Return keys in `df` that are duplicated or already written, reading only key columns."""
        incoming_keys = df.select(*self.keys)
        signed_keys = as_insertions(incoming_keys)
        if self.position():
            existing_keys = self._scan(self.entries.standing(), F.lit(True)).select(
                *self.keys
            )
            signed_keys = signed_keys.union(
                as_retractions(
                    bloom_prefilter(existing_keys, incoming_keys)
                    if self._is_large()
                    else existing_keys
                )
            )
        has_conflict = ((F.count("*") > 1) & (F.max(SIGN_COLUMN) > 0)).alias(
            "_contested"
        )
        return (
            signed_keys.groupBy(*self.keys)
            .agg(has_conflict)
            .where("_contested")
            .select(*self.keys)
        )

    def _beside_held(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Union `df` as insertions with the existing rows for `keys` as retractions."""
        if not self.position():
            return as_insertions(df)
        existing_df = self.read(matching=keys)
        return as_retractions(existing_df).unionByName(
            as_insertions(df), allowMissingColumns=True
        )

    def _standing(
        self, insertions: DataFrame, retractions: DataFrame, matching: DataFrame | None
    ) -> DataFrame:
        """Return insertions not retracted by a later entry, optionally only for `matching` keys."""
        last_retraction = F.max(_POSTED).alias("_reversed")
        is_retracted = null_to_zero("_reversed") > F.col(_POSTED)
        if matching is None or set(matching.columns) != set(self.keys):
            retracted_keys = retractions.groupBy(*self.keys).agg(last_retraction)
            candidates = (
                insertions
                if matching is None
                else self._restricted(insertions, matching)
            )
            return lookup(
                candidates, retracted_keys, self.keys, "left_anti", is_retracted
            )

        # Use one join for both filters: Spark won't split skewed keys between two same-key joins.
        requested_keys = (
            retractions.unionByName(matching, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(last_retraction, F.bool_or(F.isnull(_POSTED)).alias("_wanted"))
            .where("_wanted")
        )
        return lookup(insertions, requested_keys, self.keys, "left_semi", ~is_retracted)

    def _all_standing(self, insertions: DataFrame, retractions: DataFrame) -> DataFrame:
        """Apply `_standing` to all keys. If few were retracted, the rest skip the shuffle."""
        retraction_count = retractions.count()
        if not retraction_count:
            return insertions
        if retraction_count > insertions.count() * _MAX_REVERSAL_RATIO:
            return self._standing(insertions, retractions, None)
        splitter = BloomSplitter(retractions.select(*self.keys))
        return splitter.others(insertions).union(
            self._standing(splitter.likely(insertions), retractions, None)
        )

    def _restricted(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Semi-join to `keys_df`, salting skew-prone partial keys (e.g. account) if large."""
        if set(keys_df.columns) == set(self.keys) or not self._is_large():
            return semi_join(df, keys_df)
        salt_source = F.struct(*self.keys)
        return salted_lookup(
            df, keys_df.distinct(), keys_df.columns, salt_source, "left_semi"
        )

    def _files_with(self, folders: Sequence[str], keys_df: DataFrame) -> DataFrame:
        """Read the files containing a key in `keys_df`. The driver already lists their paths."""
        df = self._scan(folders, F.lit(True))
        file_keys = df.select(
            *keys_df.columns, F.col("_metadata.file_path").alias("_file")
        )
        files = (
            semi_join(bloom_prefilter(file_keys, keys_df), keys_df)
            .select("_file")
            .distinct()
            .collect()
        )
        if not files:
            return df.where(F.lit(False))
        return self._open(
            [unquote(file) for (file,) in files], self._schema(folders[-1])
        )

    def _is_large(self) -> bool:
        threshold_bytes = int(
            self.spark.conf.get(PREFILTER_BYTES_SETTING, str(DEFAULT_PREFILTER_BYTES))
        )
        return self._bytes() > threshold_bytes

    def _bytes(self) -> int:
        return sum(map(self._size_of, self.entries.standing()))

    def _is_balance_due(self, at: Position) -> bool:
        folders = self.entries.standing(at)
        if len(folders) < self._balance_after:
            return False
        base_size, *delta_sizes = map(self._size_of, folders)
        return sum(delta_sizes) >= base_size * _MAX_BALANCE_GROWTH_RATIO

    def _write(self, kind: str, position: Position, changes: DataFrame) -> None:
        folder = self.entries.folder(kind, position)
        sequenced_df = changes.withColumn(_POSTED, F.lit(sum(position)))
        if self._dated_by is None:
            replace_folder(folder, sequenced_df)
        else:
            # An empty partitioned write produces no file to infer the schema from.
            SchemaHistory(self.spark, self.entries.path).extend(sequenced_df.schema)
            partitioned_df = sequenced_df.withColumn(_DATE, self._dated_by).hint(
                "rebalance", _DATE
            )
            replace_folder(folder, partitioned_df, [_DATE])
        self._schemas = {folder: sequenced_df.schema}

    def _scan(self, folders: Sequence[str], date_filter: Column) -> DataFrame:
        if not folders:
            raise IncompleteTableError(
                f"nothing has been posted to {self.entries.path}"
            )
        schema = self._schema(folders[-1])
        if self._dated_by is None:
            return self._open(folders, schema)
        partitioned_schema = StructType(list(schema)).add(_DATE, "date")
        entry_dfs = (
            self._open([folder], partitioned_schema).where(date_filter).drop(_DATE)
            for folder in folders
        )
        return reduce(DataFrame.unionByName, entry_dfs)

    def _open(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        # A plain Parquet table can serve as the first entry: all of its rows count as insertions.
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .fillna({SIGN_COLUMN: 1, _POSTED: 0})
        )

    def _schema(self, latest_folder: str) -> StructType:
        """Return the latest folder's schema, which is complete because columns are only added."""
        if latest_folder in self._schemas:
            return self._schemas[latest_folder]
        if self._dated_by is not None:
            return SchemaHistory(self.spark, self.entries.path).read()
        schema = StructType(list(self.spark.read.parquet(latest_folder).schema))
        if SIGN_COLUMN in schema.names:
            return schema
        return schema.add(SIGN_COLUMN, "integer").add(_POSTED, "integer")
