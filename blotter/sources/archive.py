"""Long-term trade archive, partitioned to support pruning by day and symbol."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from blotter.functions.times import utc_date
from blotter.operators.joins import lookup
from blotter.operators.schema import conform_to_schema
from blotter.session import shuffle_partitions
from blotter.sources.files import exists, glob, glob_exists, join_path, make_folder
from blotter.sources.progress import ProgressTracker
from blotter.sources.schemas import SchemaHistory
from blotter.sources.tables import is_committed, replace_folder

_MONTH_FIELD = StructField("trade_month", DateType())
_DAY_FIELD = StructField("trade_day", DateType())
_SYMBOL_FIELD = StructField("symbol_key", StringType())
_WRITE_NAME_FIELD = StructField("write_name", StringType())
_WHOLE_TABLE = "all"
# Partitions with more rows than this are salted to spread the write across several tasks.
_PIECE_ROWS = 500_000

# The partition columns of each layout, from the oldest layout to the newest.
BY_DAY, BY_MONTH = "by_day", "by_month"
_LAYOUTS = {
    BY_DAY: [_DAY_FIELD, _SYMBOL_FIELD],
    BY_MONTH: [_MONTH_FIELD, _DAY_FIELD, _SYMBOL_FIELD],
}


def symbol_key(symbol: Column) -> Column:
    """Return a path-safe partition value: the symbol itself if already safe, otherwise its hash.

    The symbol is also stored in the data files, because partition values cannot distinguish null
    from an empty string, and file systems restrict the length, characters and case of names.
    """
    digest = F.concat(F.lit("x"), F.md5(symbol))
    partition_value = F.when(symbol.rlike(r"^[A-Z0-9]{1,24}\z"), symbol).otherwise(
        digest
    )
    return F.coalesce(partition_value, F.lit("no_symbol"))


class TradeArchive:
    """Trades partitioned by day and symbol. Adding columns or month partitioning needs no rewrite."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema = SchemaHistory(spark, path)
        self._progress = ProgressTracker(spark, path)

    def create(self, schema: StructType) -> TradeArchive:
        """Create the table if it does not exist."""
        self._schema.extend(schema)
        make_folder(self.spark, join_path(self.path, BY_DAY))
        return self

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a column that is null for existing rows. Adding it again is a no-op."""
        self._schema.extend(StructType().add(name, data_type))

    def add_month_level(self) -> None:
        """Partition future writes by month, day and symbol. Existing files are not moved."""
        make_folder(self.spark, join_path(self.path, BY_MONTH))

    def append(self, trades_df: DataFrame, write_name: str) -> None:
        """Append trades in the latest layout, dropping columns that are not in the table schema.

        The append is atomic and idempotent: rows become visible only on commit, and an already
        committed `write_name` is skipped. `trades_df` is scanned twice, so pass a materialized table.
        """
        if write_name == _WHOLE_TABLE or not re.fullmatch(r"[\w-]+", write_name):
            raise ValueError(f"{write_name!r} cannot name an append")
        self._progress.require_finished()
        layouts = self._layouts()
        if not any(
            is_committed(self.spark, self._folder(layout, write_name))
            for layout in layouts
        ):
            replace_folder(
                self._folder(layouts[-1], write_name),
                *self._laid_out(trades_df, layouts[-1]),
            )

    def overwrite(self, trades_df: DataFrame, layout: str | None = None) -> None:
        """Overwrite all trades, using the latest layout by default. `trades_df` is scanned twice.

        If interrupted, reads of the archive fail until a later overwrite completes.
        """
        layout = layout or self._layouts()[-1]
        self._progress.begin()
        for layout_name in self._layouts():
            replace_folder(
                join_path(self.path, layout_name),
                *self._laid_out(trades_df.limit(0), layout_name),
            )
        replace_folder(
            self._folder(layout, _WHOLE_TABLE), *self._laid_out(trades_df, layout)
        )
        self._progress.finish()

    def read(
        self,
        days: tuple[date, date] | None = None,
        symbols: Sequence[str | None] | None = None,
    ) -> DataFrame:
        """Read trades from all layouts, including the `trade_day` and `layout` columns.

        `days` is an inclusive date range. Both `days` and `symbols` prune partitions in every layout.
        """
        self._progress.require_finished()
        schema = self._schema.read()
        layout_dfs = []
        for layout in self._layouts():
            read_schema = StructType([*schema, _WRITE_NAME_FIELD, *_LAYOUTS[layout]])
            df = self._open(layout, read_schema)
            df = df.where(~F.col(_WRITE_NAME_FIELD.name).isin(self._unfinished(layout)))
            if days is not None:
                df = df.where(F.col(_DAY_FIELD.name).between(*days))
            if symbols is not None:
                symbol_keys = [
                    symbol_key(F.lit(symbol).cast("string")) for symbol in symbols
                ]
                df = df.where(F.col(_SYMBOL_FIELD.name).isin(symbol_keys))
            layout_dfs.append(
                df.select(*schema.names, _DAY_FIELD.name, F.lit(layout).alias("layout"))
            )
        return reduce(DataFrame.unionByName, layout_dfs)

    def _open(self, layout: str, schema: StructType) -> DataFrame:
        """Read a layout by globbing its day partitions: one listing job, versus one per day from the root."""
        root = join_path(self.path, layout)
        reader = self.spark.read.schema(schema)
        day_glob = join_path(
            root,
            *(
                f"{field.name}=*"
                for field in [_WRITE_NAME_FIELD, *_LAYOUTS[layout][:-1]]
            ),
        )
        if not glob_exists(self.spark, day_glob):
            return reader.parquet(root)
        return reader.option("basePath", root).parquet(day_glob)

    def _layouts(self) -> list[str]:
        layouts = [
            name for name in _LAYOUTS if exists(self.spark, join_path(self.path, name))
        ]
        if not layouts:
            raise FileNotFoundError(f"no trade archive at {self.path}")
        return layouts

    def _folder(self, layout: str, write_name: str) -> str:
        return join_path(self.path, layout, f"{_WRITE_NAME_FIELD.name}={write_name}")

    def _unfinished(self, layout: str) -> list[str]:
        write_dirs = glob(self.spark, self._folder(layout, "*"))
        return [
            path.rpartition("=")[2]
            for path in write_dirs
            if not is_committed(self.spark, path)
        ]

    def _laid_out(
        self, trades_df: DataFrame, layout: str
    ) -> tuple[DataFrame, list[str]]:
        """Return the trades conformed and repartitioned for writing, and their partition columns."""
        day = utc_date(F.col("trade_ts"))
        exprs = {
            _MONTH_FIELD.name: F.trunc(day, "month"),
            _DAY_FIELD.name: day,
            _SYMBOL_FIELD.name: symbol_key(F.col("symbol")),
        }
        partition_keys = [field.name for field in _LAYOUTS[layout]]
        df = conform_to_schema(trades_df, self._schema.read()).withColumns(
            {k: exprs[k] for k in partition_keys}
        )
        # Hash partitioning balances the number of output files per task, even when some days are sparse.
        salt_counts_df = df.groupBy(*partition_keys).agg(
            F.ceil(F.count("*") / _PIECE_ROWS).alias("_pieces")
        )
        joined_df = lookup(
            df, F.broadcast(salt_counts_df.where(F.col("_pieces") > 1)), partition_keys
        )
        salt = F.pmod(F.xxhash64("trade_id"), F.col("_pieces"))
        repartitioned_df = joined_df.repartition(
            shuffle_partitions(self.spark), *partition_keys, salt
        )
        return repartitioned_df.drop("_pieces"), partition_keys
