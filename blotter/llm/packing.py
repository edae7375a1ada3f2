"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than the sequence length are split, and no tokens are dropped.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import file_sets
from blotter.llm.bpe import BytePairCodec
from blotter.llm.strings import from_flat_bytes, to_flat_bytes, to_list_array
from blotter.llm.tasks import map_batches, rebatch_by_text_size, with_valid_text
from blotter.sources.files import join_path
from blotter.sources.scratch import materialize, temporary_steps

_MANIFEST_SCHEMA = (
    "ids_file string, segments_file string, n_sequences long, n_tokens long"
)
_SEQUENCE_SCHEMA = (
    "ids_file string, sequence long, n_tokens int, input_ids binary, cu_seqlens array<int>, "
    "position_resets array<int>, doc_ids array<long>, doc_offsets array<long>"
)
# Maximum number of hot keys to salt. Any remaining key accounts for a smaller share of the corpus.
_MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class SequenceLayout:
    """Sequences of `length` token ids. `end_id`, the largest id, is the EOS and padding token."""

    length: int
    end_id: int

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")


class CapacityTree:
    """A max segment tree that indexes open bins by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        """Insert a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits `size`; return its id and remaining capacity, or None."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def pack_best_fit(sizes: Iterable[int], capacity: int) -> list[int]:
    """Return each item's bin id, in O(log capacity) per item. Sizes must be 1 to `capacity`."""
    open_bins = CapacityTree(capacity)
    n_bins = 0
    assignments = []
    for size in sizes:
        bin_id, remaining = open_bins.take(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        open_bins.add(bin_id, remaining - size)
        assignments.append(bin_id)
    return assignments


def write_packed(
    docs: DataFrame,
    ranks: dict[bytes, int],
    folder: str,
    sequence_length: int = 2048,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize and pack all documents into `folder` and return the manifest, one row per matrix.

    Tokens are shuffled once: chunks are hash-partitioned into shards of about `shard_bytes` of
    text, and each shard is packed independently. Heavily duplicated rows are salted to avoid skew.

    Each matrix is an `.ids.npy` file that can be memory-mapped. Its `.segments.npz` file stores
    `position_ids` of the same shape, which reset at every segment and are 0 in padding. It also
    stores each segment's `cu_seqlens` (end offset within the row), `doc_ids`, `has_doc_id` and
    `doc_offsets` (offset of its first token within the document). Row r contains the segments from
    `row_splits[r]` to `row_splits[r + 1]`.

    Every document ends with an EOS token, the first id beyond the vocabulary, so null or empty
    text produces only that token. Null ids and duplicate rows are packed like any other row.
    Empty input produces no files.
    """
    codec = BytePairCodec(ranks, _CompiledMerge(ranks))
    layout = SequenceLayout(sequence_length, end_id=codec.size)
    folder = file_sets.resolve_shared_folder(docs.sparkSession, folder)
    text_df = with_valid_text(docs.select(F.col("doc_id").cast("long"), "text"))
    text_df = text_df.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    n_shards, hot_keys = _plan_shards(text_df, shard_bytes)

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for part, chunks in enumerate(_iter_bounded_tables(batches, 4 * shard_bytes)):
            yield _write_matrix(
                chunks, layout, folder, f"shard-{key[0].as_py():07d}-{part}"
            )

    shard = F.pmod(F.xxhash64("doc_id", "doc_offset", "ids", "salt"), F.lit(n_shards))
    sharded_df = (
        _pieces(text_df, codec, layout, hot_keys)
        .withColumn("shard", shard)
        .drop("salt")
    )
    return file_sets.commit(
        folder, sharded_df.groupBy("shard").applyInArrow(write_shard, _MANIFEST_SCHEMA)
    )


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per sequence, with raw token id bytes, segment boundaries and source documents.

    The returned `cu_seqlens` starts with 0, as variable-length attention kernels expect.
    `position_resets` lists the non-padding indices where the stored position id is 0.
    """
    folder = file_sets.resolve_shared_folder(spark, folder)

    def read_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield _read_matrix(folder, entry["ids_file"], entry["segments_file"])

    return map_batches(
        file_sets.repartition_files(file_sets.manifest(spark, folder)),
        read_matrices,
        _SEQUENCE_SCHEMA,
    )


class _CompiledMerge:
    """Applies BPE merges to a pre-token with tiktoken, since tokenization dominates packing cost."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        # Input is already pre-tokenized, and the split pattern overflows on long whitespace runs.
        self._encoding = tiktoken.Encoding(
            "packing", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def __call__(self, pre_token: bytes) -> list[int]:
        return self._encoding.encode_ordinary(pre_token.decode())


def _plan_shards(text_df: DataFrame, shard_bytes: int) -> tuple[int, list[int]]:
    """Return the shard count and the hot keys: hashes of rows whose duplicates alone fill a shard."""
    size = F.max(F.octet_length("text") + 1).alias("size")
    duplicate_bytes = (F.col("copies") - 1) * F.col("size")
    with temporary_steps():
        sizes_df = materialize(
            text_df.groupBy("row_hash").agg(size, F.count("*").alias("copies"))
        )
        text_bytes = sizes_df.agg(F.sum(F.col("copies") * F.col("size"))).first()[0]
        hot_keys_df = sizes_df.where(duplicate_bytes >= shard_bytes).orderBy(
            duplicate_bytes.desc(), "row_hash"
        )
        hot_keys = [row.row_hash for row in hot_keys_df.take(_MAX_HOT_KEYS)]
    return -(-(text_bytes or 1) // shard_bytes), hot_keys


def _pieces(
    text_df: DataFrame,
    codec: BytePairCodec,
    layout: SequenceLayout,
    hot_keys: list[int],
) -> DataFrame:
    """Tokenize documents and split them into chunks no longer than one sequence.

    Returns `doc_id`, `salt`, `doc_offset` and `ids` (raw bytes) per chunk. The salt is a
    per-partition counter for each of the `hot_keys`, and is null for all other rows. Duplicates
    are identical, so a retried task produces the same rows regardless of input order.
    """
    broadcast_codec = text_df.sparkSession.sparkContext.broadcast(codec)

    def tokenize_and_chunk(texts: pa.Array) -> pa.ListArray:
        token_ids = broadcast_codec.value.encode(texts)
        doc_bounds = token_ids.offsets.to_numpy().astype(np.int64)
        ids = token_ids.values.to_numpy().astype(layout.id_type)
        ids = np.insert(ids, doc_bounds[1:], layout.end_id)
        doc_bounds = doc_bounds + np.arange(len(doc_bounds))
        chunk_counts = -(-np.diff(doc_bounds) // layout.length)
        doc_offsets = _concat_ranges(chunk_counts) * layout.length
        chunk_bounds = np.append(
            np.repeat(doc_bounds[:-1], chunk_counts) + doc_offsets, len(ids)
        )
        chunk_bytes = from_flat_bytes(
            ids.view(np.uint8), chunk_bounds * ids.itemsize
        ).cast(pa.binary())
        chunks = pa.StructArray.from_arrays(
            [doc_offsets, chunk_bytes], ["doc_offset", "ids"]
        )
        return to_list_array(chunks, np.append(0, np.cumsum(chunk_counts)))

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt_counters = {
            key: count(TaskContext.get().partitionId() << 32) for key in hot_keys
        }
        for batch in rebatch_by_text_size(batches):
            hashes = batch["row_hash"].to_pylist()
            salts = pa.array(
                [
                    next(salt_counters[h]) if h in salt_counters else None
                    for h in hashes
                ],
                "int64",
            )
            columns = {
                "doc_id": batch["doc_id"],
                "salt": salts,
                "pieces": tokenize_and_chunk(batch["text"]),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, salt long, pieces array<struct<doc_offset: long, ids: binary>>"
    )
    return map_batches(text_df, chunk_partition, schema).select(
        "doc_id", "salt", F.inline("pieces")
    )


def _iter_bounded_tables(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a shard as one table, or several if unsalted duplicates push it past `max_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    yield pa.Table.from_batches(buffer)


def _write_matrix(
    chunks: pa.Table, layout: SequenceLayout, folder: str, stem: str
) -> pa.RecordBatch:
    sizes = pc.binary_length(chunks["ids"]).to_numpy() // layout.id_type.itemsize
    tie_breakers = [(name, "ascending") for name in ("doc_id", "doc_offset", "ids")]
    chunks_with_size = chunks.append_column("size", pa.array(sizes))
    size_order = pc.sort_indices(
        chunks_with_size, [("size", "descending"), *tie_breakers]
    ).to_numpy()
    row_indices = np.array(pack_best_fit(sizes[size_order].tolist(), layout.length))
    packed_order = size_order[np.argsort(row_indices, kind="stable")]
    chunks, sizes = chunks.take(packed_order).combine_chunks(), sizes[packed_order]

    segment_counts = np.bincount(row_indices)
    row_splits = np.append(0, np.cumsum(segment_counts))
    token_offsets = np.append(0, np.cumsum(sizes))
    is_token = np.arange(layout.length) < np.diff(token_offsets[row_splits])[:, None]
    matrix = np.full(is_token.shape, layout.end_id, layout.id_type)
    matrix[is_token] = to_flat_bytes(chunks["ids"].chunk(0))[0].view(layout.id_type)
    position_range = np.arange(layout.length, dtype=np.min_scalar_type(layout.length))
    position_ids = np.zeros(is_token.shape, position_range.dtype)
    position_ids[is_token] = np.concatenate([position_range[:size] for size in sizes])

    ids_buffer = io.BytesIO()
    segments_buffer = io.BytesIO()
    np.save(ids_buffer, matrix)
    np.savez_compressed(
        segments_buffer,
        position_ids=position_ids,
        row_splits=row_splits,
        cu_seqlens=(
            token_offsets[1:]
            - np.repeat(token_offsets[row_splits[:-1]], segment_counts)
        ).astype(np.int32),
        doc_ids=chunks["doc_id"].fill_null(0).to_numpy(),
        has_doc_id=chunks["doc_id"].is_valid().to_numpy(),
        doc_offsets=chunks["doc_offset"].to_numpy(),
    )
    publish = partial(file_sets.publish, folder, stem)
    manifest_entry = {
        "ids_file": publish(".ids.npy", ids_buffer.getbuffer()),
        "segments_file": publish(".segments.npz", segments_buffer.getbuffer()),
        "n_sequences": len(matrix),
        "n_tokens": int(token_offsets[-1]),
    }
    return pa.RecordBatch.from_pylist([manifest_entry])


def _read_matrix(folder: str, ids_file: str, segments_file: str) -> pa.RecordBatch:
    with file_sets.open_file(join_path(folder, ids_file)) as stream:
        matrix = np.load(stream)
    with file_sets.open_file(join_path(folder, segments_file)) as stream:
        metadata = dict(np.load(stream))
    row_splits = metadata["row_splits"]
    segment_ends = metadata["cu_seqlens"]
    length = matrix.shape[1]
    row_indices = np.arange(len(matrix) + 1)
    n_tokens = segment_ends[row_splits[1:] - 1]
    resets = np.flatnonzero(
        (metadata["position_ids"] == 0) & (np.arange(length) < n_tokens[:, None])
    )
    columns = {
        "ids_file": pa.repeat(ids_file, len(matrix)),
        "sequence": row_indices[:-1],
        "n_tokens": n_tokens,
        "input_ids": from_flat_bytes(
            matrix.ravel().view(np.uint8), row_indices * matrix[0].nbytes
        ).cast(pa.binary()),
        "cu_seqlens": to_list_array(
            np.insert(segment_ends, row_splits[:-1], 0), row_splits + row_indices
        ),
        "position_resets": to_list_array(
            np.int32(resets % length), np.searchsorted(resets, row_indices * length)
        ),
        "doc_ids": to_list_array(
            pa.array(metadata["doc_ids"], mask=~metadata["has_doc_id"]), row_splits
        ),
        "doc_offsets": to_list_array(metadata["doc_offsets"], row_splits),
    }
    return pa.record_batch(columns)


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each n in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
