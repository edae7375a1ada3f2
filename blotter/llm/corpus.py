"""Helpers for reading corpus tables, building row join keys and splitting labels for training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.files import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def null_to_empty(column: Column | str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return F.coalesce(column, F.lit(""))


def row_join_key(docs: DataFrame) -> Column:
    """Build the key for joining results back to `docs`.

    The key includes a text hash to distinguish documents with null or duplicate ids.
    """
    # Match the stored key's type exactly, so joins need no cast and can reuse their shuffle.
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]))
    return key.cast("struct<doc_id: bigint, text_hash: bigint>")


@dataclass(frozen=True)
class Holdout:
    """A holdout split of the documents where `crc32(doc_id) % folds == remainder`."""

    folds: int
    remainder: int

    def contains(self) -> Column:
        """Return whether the row's `doc_id` is held out. Null ids are never held out."""
        fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.folds
        return fold.eqNullSafe(self.remainder)

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return `doc_id` and `label` for the rows outside the holdout set."""
        return labels.where(~self.contains()).select(
            "doc_id", F.col(label_col).alias("label")
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labels and return `doc_id`, `text` and `label` for their documents.

    Taking the labels with the lowest id hashes makes the sample independent of partitioning, and
    `max_rows` bounds the broadcast size. Null labels and null ids are dropped.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
        .distinct()
    )
    return docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
