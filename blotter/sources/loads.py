"""An append-only table partitioned by load ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from blotter.sources.files import glob, join_path
from blotter.sources.schemas import SchemaHistory
from blotter.sources.tables import mark_committed, replace_folder


class LoadPartitionedTable:
    """A Parquet table partitioned by the integer column named by `load`."""

    def __init__(self, spark: SparkSession, path: str, load: str = "batch_id") -> None:
        self.spark = spark
        self.path = path
        self.load = load
        self._schema = SchemaHistory(spark, path)

    def append(self, df: DataFrame) -> None:
        """Write complete loads, overwriting only the partitions present in `df`.

        This makes redeliveries and retries idempotent. New columns extend the table schema.
        The input is already grouped by load, so it is written without a shuffle.
        """
        self._schema.extend(df.schema)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.load).parquet(self.path)

    def append_load(self, load_id: int, df: DataFrame) -> None:
        """Overwrite the partition for `load_id` with `df`, which may be empty."""
        self._schema.extend(
            df.withColumn(self.load, F.lit(load_id).cast("bigint")).schema
        )
        replace_folder(
            join_path(self.path, self.folder_of(load_id)), df.drop(self.load)
        )
        mark_committed(self.spark, self.path)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with the complete loads in `df`."""
        replace_folder(self.path, df, [self.load])
        self._schema.extend(df.schema)

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a column that is null for existing rows. Adding it again is a no-op."""
        self._schema.extend(StructType().add(name, data_type))

    def read(self) -> DataFrame:
        """Read all rows. Filtering on the load column prunes partitions."""
        schema = self._schema.read()
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.select(*(f"`{name}`" for name in schema.fieldNames()))

    def stored_loads(self) -> DataFrame:
        """List the stored load IDs from partition folder names, without reading any rows."""
        folders = glob(self.spark, join_path(self.path, self.folder_of("*")))
        load_ids = F.lit([int(folder.rpartition("=")[2]) for folder in folders]).cast(
            "array<bigint>"
        )
        return self.spark.tvf.explode(load_ids).toDF(self.load)

    def folder_of(self, load: int | str) -> str:
        """Return a load's partition folder, relative to the table path."""
        return f"{self.load}={load}"
