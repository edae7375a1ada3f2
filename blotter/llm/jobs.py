"""Jobs that run each operator with production parameters on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    bpe,
    decontamination,
    file_sets,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    simhash,
    toxicity,
    warc,
)
from blotter.llm.corpus import Holdout, read_table

QUALITY_HOLDOUT = Holdout(folds=5, remainder=0)
TOXICITY_HOLDOUT = Holdout(folds=4, remainder=2)
SCORE_THRESHOLD = 0.3


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank_file: str | None = None,
) -> DataFrame:
    """Pack all documents into matrices with 2,048 token ids per row, then read every row back."""
    folder = file_sets.resolve_shared_folder(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    packing.write_packed(docs, bpe.read_ranks(rank_file), folder)
    return packing.read_packed(spark, folder)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    report = decontamination.build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.withColumn(
        "item_ids", F.array_join(F.col("item_ids").cast("array<string>"), ",")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans as kind:start:end, without exposing their values."""
    docs = read_table(spark, data_dir, "documents")
    model = secrets.train(secrets.build_training_samples(docs))
    detections = secrets.find_secrets(docs, model, whole_matches=True)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return detections.select(
        "doc_id",
        *map(count_spans, secrets.BASE_PATTERNS),
        F.sha2(format_spans(filter_spans(*secrets.BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(secrets.RANDOM_KIND),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble, holding out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = QUALITY_HOLDOUT.training_labels(
        read_table(spark, data_dir, "labels"), "quality"
    )
    scores = quality_classifier.score(docs, quality_classifier.train(docs, labels))
    return _with_prediction(scores, QUALITY_HOLDOUT)


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide which documents to keep using a weighted vote of quality rules."""
    return quality_rules.classify_documents(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read the records back, including corrupt ones."""
    folder = file_sets.resolve_shared_folder(spark, output_dir)
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(
        warc.list_committed_archives(spark, folder), with_payload=False
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from its clauses, holding out 25% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = TOXICITY_HOLDOUT.training_labels(
        read_table(spark, data_dir, "labels"), "toxic"
    )
    return _with_prediction(
        toxicity.score(docs, toxicity.train(docs, labels)), TOXICITY_HOLDOUT
    )


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    codec = bpe.BytePairCodec(bpe.read_ranks(rank_file))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        F.shiftright(F.length("id_bytes"), 2).cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _with_prediction(scores: DataFrame, holdout: Holdout) -> DataFrame:
    extra_cols = [name for name in scores.columns if name not in ("doc_id", "score")]
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    held_out = holdout.contains().alias("held_out")
    return scores.select("doc_id", held_out, "score", predicted, *extra_cols)
