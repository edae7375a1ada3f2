"""Landing folders: `trades/*.json` and `account_events/*.json`, one JSON object per line.

A delivery is either a single file or a `split=<name>` folder of part files, which lets a very
large one be written in parallel. The parts are read as a single source file called `<name>`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.compare import checksum
from blotter.session import run_concurrently
from blotter.sources.feeds import FEEDS, Feed, read_input
from blotter.sources.files import glob_exists, join_path
from blotter.sources.scratch import ScratchFolder

# A landing folder, or a mapping from each feed to a path, URI or glob pattern.
LandingPaths = str | Mapping[Feed, str]

# A backlog is processed in batches of at most this size, so a failure loses only one batch's work.
DELIVERY_BYTES_SETTING = "spark.blotter.maxDeliveryBytes"
DEFAULT_DELIVERY_BYTES = 2**38

# By default a stream skips files a week older than the newest one, which can drop copied files.
UNLIMITED_FILE_AGE = "36500d"

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_SPLIT = "split"


def max_delivery_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per batch. A larger file forms its own batch."""
    return int(spark.conf.get(DELIVERY_BYTES_SETTING, str(DEFAULT_DELIVERY_BYTES)))


def read_lines(
    spark: SparkSession, landing_paths: LandingPaths, feed: Feed
) -> DataFrame:
    """Read every line of a feed's landing files as `source_file` and `payload`.

    A wildcard with no matches returns an empty DataFrame. A missing file or folder is an error.
    """
    pattern = get_file_pattern(landing_paths, feed)
    folder, _, name = pattern.rpartition("/")
    if (
        "*" in name
        and not glob_exists(spark, pattern)
        and glob_exists(spark, folder or ".")
    ):
        return create_empty_lines_df(spark)
    text_df = spark.read.options(**_TEXT_OPTIONS).text(pattern)
    return text_df.select(_source_file_column(), F.col("value").alias("payload"))


def list_files(spark: SparkSession, landing_paths: LandingPaths) -> DataFrame:
    """List the `feed`, `source_file` and `bytes` of each landing file without opening it."""

    def list_feed_files(feed: Feed) -> DataFrame:
        listing_df = _read_file_listing(spark, [get_file_pattern(landing_paths, feed)])
        return listing_df.select(
            F.lit(feed.label).alias("feed"), _source_file_column(), "length"
        )

    files_df = reduce(DataFrame.union, map(list_feed_files, FEEDS))
    return files_df.groupBy("feed", "source_file").agg(F.sum("length").alias("bytes"))


def create_empty_lines_df(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the same schema as `read_lines`."""
    return spark.sql("SELECT '' AS source_file, '' AS payload WHERE false")


def read_lines_stream(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Stream the same lines as `read_lines`, processing each file once."""
    stream_options = {
        "maxFileAge": UNLIMITED_FILE_AGE,
        "maxBytesPerTrigger": max_delivery_bytes(spark),
    }
    text_df = spark.readStream.options(**_TEXT_OPTIONS, **stream_options).text(
        get_file_pattern(input_dir, feed)
    )
    return text_df.select(_source_file_column(), F.col("value").alias("payload"))


def get_file_pattern(landing_paths: LandingPaths, feed: Feed) -> str:
    """Return the glob pattern for a feed's landing files."""
    if isinstance(landing_paths, Mapping):
        return landing_paths[feed]
    return join_path(landing_paths, feed.landing_folder, f"{{*.json,{_SPLIT}=*}}")


def fingerprint(spark: SparkSession, landing_paths: LandingPaths) -> str:
    """Compute a checksum that changes when a landing file is added, removed or rewritten.

    Uses only paths, sizes and modification times; no file is opened.
    """
    listing_df = _read_file_listing(
        spark, [get_file_pattern(landing_paths, feed) for feed in FEEDS]
    )
    return str(
        listing_df.agg(checksum(["path", "length", "modificationTime"])).first()[0]
    )


def write_landing_files(lines_df: DataFrame, input_dir: str, feed: Feed) -> None:
    """Write archived lines (`source_file`, `line_no`, `payload`) back into a landing folder."""
    (
        lines_df.select(F.url_encode("source_file").alias(_SPLIT), "line_no", "payload")
        .hint("rebalance", _SPLIT)
        .sortWithinPartitions(_SPLIT, "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy(_SPLIT)
        .text(join_path(input_dir, feed.landing_folder))
    )


def restore_landing(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    files: Column | None = None,
) -> str:
    """Restore the line tables in `data_dir` to a new landing folder and return its path.

    `files` is an optional filter on `source_file`, for restoring only some deliveries.
    """
    folder = ScratchFolder(spark, "landing")

    def restore_feed(feed: Feed) -> None:
        lines_df = read_input(spark, data_dir, feed.lines_table)
        write_landing_files(
            lines_df if files is None else lines_df.where(files), folder.path, feed
        )

    run_concurrently(spark, *(partial(restore_feed, feed) for feed in feeds))
    folder.remove_at_exit()
    return folder.path


def _read_file_listing(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    matched_patterns = [pattern for pattern in patterns if glob_exists(spark, pattern)]
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(matched_patterns)
    )


def _source_file_column() -> Column:
    split_name = F.regexp_extract(
        "_metadata.file_path", rf"/{_SPLIT}=([^/]+)/[^/]+$", 1
    )
    # The name is encoded three times: by `write_landing_files`, as a partition value and as a URI.
    file_name = F.when(
        split_name != "", F.url_decode(_percent_decode(_percent_decode(split_name)))
    ).otherwise(_percent_decode(F.col("_metadata.file_name")))
    return file_name.alias("source_file")


def _percent_decode(path: Column) -> Column:
    """Decode a percent-encoded path, treating plus signs as literals."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
