"""Training data pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the previous stage's output and the data directory for labels and benchmarks. All
but the last preserve their input columns, including extra ones. Every stage treats null text as
empty, accepts null IDs and duplicate rows, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, decontamination, quality_classifier, secrets, simhash
from blotter.llm.corpus import read_table
from blotter.llm.jobs import QUALITY_HOLDOUT, SCORE_THRESHOLD
from blotter.sources.scratch import ScratchFolder, temporary_steps
from blotter.sources.tables import Warehouse


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a rule ensemble on the labelled documents and use it to drop low-quality documents."""
    labels_df = QUALITY_HOLDOUT.training_labels(
        read_table(spark, sf_dir, "labels"), "quality"
    )
    model = quality_classifier.train(docs, labels_df)
    return quality_classifier.filter_by_quality(docs, model, SCORE_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=4, radius=4)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`. No rows are dropped."""
    model = secrets.train(secrets.build_training_samples(docs))
    return secrets.redact(docs, model, length_column="n_chars")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and whether the tokens decode to its text."""
    encoded_df = bpe.encode(docs, bpe.BytePairCodec(bpe.read_ranks()))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each output is written to the shared directory as Parquet and deleted once the next is written.
    """
    scratch_dir = ScratchFolder(spark, "corpus").remove_at_exit()
    docs = read_table(spark, sf_dir, "documents")
    previous_name = None
    for name, stage in STAGES:
        with temporary_steps():
            docs = Warehouse(spark, scratch_dir.path).write(
                name, stage(spark, docs, sf_dir)
            )
        if previous_name:
            scratch_dir.remove(previous_name)
        previous_name = name
    return docs
