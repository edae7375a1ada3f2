"""Write WARC archives with payload deduplication, and read them with corrupt record recovery."""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm import file_sets
from blotter.llm.corpus import null_to_empty
from blotter.llm.tasks import map_batches
from blotter.llm.warc_records import (
    CorruptRange,
    WarcRecord,
    digest_to_hex,
    recover_records,
    serialize_record,
)
from blotter.operators.joins import lookup, salted_lookup
from blotter.sources.scratch import materialize

logger = logging.getLogger(__name__)

RESPONSE = "response"
REVISIT = "revisit"
GAP = "gap"

# The profile that the WARC 1.1 standard defines for revisits of an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\r\ncontent-length: *([0-9]{1,18})\b")
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 256
_ENTRY_SCHEMA = (
    "path string, start long, end long, record_type string, problem string, record_id string, "
    "url string, page_id long, refers_to long, payload_bytes long, payload_digest string"
)


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 64 << 20,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the directory's manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id gets the
    response record and the others get revisit records. Only ids and digests are shuffled to find
    duplicates. The writer rolls over to a new archive once the current one reaches `archive_bytes`.

    Null html becomes an empty payload and a null url becomes `about:blank`. Spaces and control
    characters in urls are percent-encoded. A page with a null id is always a response. Duplicate
    rows each get a record, extra columns are ignored, and empty input produces no archives.
    """
    archive_dir = file_sets.resolve_shared_folder(pages.sparkSession, archive_dir)
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    revisits = _find_revisits(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_serialize_page_record(page, warc_date) for page in _rows(batches))
        for file_index, file_records in enumerate(
            _batch_by_size(((r, len(r)) for r in records), archive_bytes)
        ):
            stem = f"pages-{TaskContext.get().partitionId():06d}-{file_index:03d}"
            file_name = file_sets.publish(
                archive_dir, stem, ".warc.gz", b"".join(file_records)
            )
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, "n_records": len(file_records)}]
            )

    pages_with_refs = lookup(hashed_pages, revisits, ["page_id", "digest"])
    return file_sets.commit(
        archive_dir,
        map_batches(pages_with_refs, write_partition, "file string, n_records long"),
    )


def list_committed_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the `path` of each archive from the directory's last committed `write_archives` run."""
    prefix = F.lit(f"{file_sets.resolve_shared_folder(spark, archive_dir)}/")
    return file_sets.manifest(spark, archive_dir).select(
        F.concat(prefix, "file").alias("path")
    )


def read_archives(
    archives: DataFrame,
    with_payload: bool = True,
    max_record_bytes: int = 256 << 20,
    part_bytes: int = 2 << 30,
) -> DataFrame:
    """Read the files in the `path` column into one row per valid record or corrupt byte range.

    Every row has `start` and `end` byte offsets. Corrupt ranges are logged and quarantined as rows
    with `record_type` 'gap' and a `problem`. A revisit has no `payload`, but reports the size and
    digest of the payload it references. `page_id` and `refers_to` are null for archives written by
    other tools. Null paths and empty files produce no rows.

    Files are streamed in splits of `part_bytes`, so large files are read in parallel. Splitting
    does not affect the output, but each split rereads about `max_record_bytes` of the previous one.
    """
    schema = StructType.fromDDL(
        _ENTRY_SCHEMA + (", payload binary" if with_payload else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_split(path: str, start: int) -> Iterator[tuple[dict, int]]:
        with file_sets.open_file(path) as file:
            for entry in recover_records(
                file, max_record_bytes, range(start, start + part_bytes)
            ):
                location = {"path": path, "start": entry.start, "end": entry.end}
                if isinstance(entry, CorruptRange):
                    logger.warning("%s: quarantined bytes %d to %d: %s", path, *entry)
                    yield {
                        **location,
                        "record_type": GAP,
                        "problem": entry.reason,
                    }, len(path)
                else:
                    yield {**location, **_extract_record_fields(entry)}, len(
                        path
                    ) + len(entry.block)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _rows(batches):
            for rows in _batch_by_size(read_split(**split), _BATCH_BYTES):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(
        file_sets.repartition_files(_plan_file_splits(archives, part_bytes)),
        read_partition,
        schema,
    )


def _plan_file_splits(archives: DataFrame, part_bytes: int) -> DataFrame:
    """Return the `path` and `start` offset of each split. File sizes are read on the executors."""

    def generate_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in _rows(batches):
            with file_sets.open_file(archive["path"]) as file:
                start_offsets = pa.array(range(0, file.size(), part_bytes), pa.int64())
            split_paths = pa.repeat(archive["path"], len(start_offsets))
            yield pa.record_batch({"path": split_paths, "start": start_offsets})

    paths = file_sets.repartition_files(archives.select("path").dropna())
    return map_batches(paths, generate_splits, "path string, start long")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `digest` and `refers_to` for pages that duplicate a higher id's payload."""
    digests = materialize(pages.select("page_id", "digest"))
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
        .where(F.col("first") < F.col("refers_to"))
        .drop("first")
    )
    duplicate_pages = salted_lookup(
        digests, duplicate_digests, ["digest"], "page_id", "inner"
    )
    return materialize(
        duplicate_pages.where(F.col("page_id") < F.col("refers_to")).distinct()
    )


def _serialize_page_record(page: dict, warc_date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _INVALID_URI_CHAR_PATTERN.sub(
            lambda m: quote(m[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not is_revisit:
        return serialize_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(page["refers_to"], page["digest"]),
        "Refers-To-Page-ID": page["refers_to"],
    }
    return serialize_record({**headers, **revisit_headers}, http_header)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _extract_record_fields(record: WarcRecord) -> dict:
    headers = record.headers
    http_header = b""
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if headers["warc-type"] == REVISIT:
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        size = length_match and int(length_match[1])
        digest = digest_to_hex(headers.get("warc-payload-digest", ""))
        payload = None
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_page_id(headers.get("page-id", "")),
        "refers_to": _parse_page_id(headers.get("refers-to-page-id", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_page_id(text: str) -> int | None:
    is_long = re.fullmatch(r"-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
    return int(text) if is_long else None


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], target_bytes: int
) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_bytes += size
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
