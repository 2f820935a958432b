"""Exact substring deduplication using bucketed suffix sorting.

A suffix's *window* is its first ``min_bytes`` bytes. Its initial bucket is the window's minimizer
(the q-gram with the smallest hash), so equal windows always share a bucket, as do long runs of
consecutive suffixes. Each run, or *segment*, is stored as one row. Bytes are fetched only for
buckets that may contain a duplicate, once per distinct segment. Those buckets are then refined
until equal windows are grouped together.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.functions.windows import cumulative_frame
from tallyvault.llm.bucket_pointers import bucket_pointers, suffix_prefix_keys
from tallyvault.llm.rows import (
    DOC_KEY_DDL,
    doc_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyvault.llm.workspace import Workspace
from tallyvault.operators.skew import broadcast_if_small
from tallyvault.sources.folders import stage

MIN_BYTES = 200

# Long enough that unrelated texts rarely share a q-gram, short enough to produce long segments.
_GRAM_BYTES = 32

# Number of suffixes bucketed at a time per text. This also bounds the segment size.
_CHUNK_SUFFIXES = 1 << 15

# Average bytes per refinement call, and the maximum bytes a single bucket may contribute.
_SHARD_BYTES = 1 << 16
MAX_BUCKET_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SEGMENT_KEYS = ["bucket", "checksum"]
_SEGMENT_COLUMNS = ["bucket", "checksum", "start", "suffixes", "grams"]
_REPEATS_SCHEMA = "bucket bigint, checksum bigint, first bigint, last bigint"


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Duplicates are detected on the original input and never cross document boundaries.

    Returns all rows with ``removed_spans`` (maximal byte ranges from ``begin`` to an exclusive
    ``end``), the remaining ``kept_bytes``, and ``kept_text``, in which partially removed characters
    become U+FFFD. Null, empty and short texts have no spans. Repeated rows count as duplicates of
    each other. Empty input gives empty output. See ``tallyvault.llm.rows`` for other edge cases.

    Buckets above ``max_bucket_bytes`` are too large for one task. They are split by full window in
    a distributed aggregation, which gives the same result.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("data"))
    with Workspace(docs.sparkSession) as workspace:
        segments = _find_candidate_segments(texts, min_bytes, workspace)
        contents = workspace.stage(_deduplicate_segments(segments, texts, min_bytes))
        repeats = _find_repeated_suffixes(
            contents, min_bytes, max_bucket_bytes, workspace
        )
        spans = stage(_merge_spans(segments.join(repeats, _SEGMENT_KEYS), min_bytes))

    removed = F.coalesce("spans", F.array())
    deduped_bytes = F.arrow_udf(_remove_spans, "binary")(
        text_or_empty("row.text").cast("binary"), removed
    )
    joined = pack_rows(docs, doc_key()).join(spans.hint("shuffle_hash"), "doc", "left")
    return unpack_rows(
        joined.withColumn("kept", deduped_bytes),
        removed_spans=removed,
        kept_bytes=F.col("kept"),
        kept_text=F.make_valid_utf8(F.col("kept").cast("string")),
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Return the segments of all buckets whose q-gram occurs at two or more positions."""
    schema = ", ".join([DOC_KEY_DDL, *[f"{name} bigint" for name in _SEGMENT_COLUMNS]])
    segments = workspace.stage(
        texts.mapInArrow(partial(_split_into_segments, window), schema)
    )
    candidate_buckets = workspace.stage(
        segments.groupBy("bucket")
        .agg(F.sum("grams").alias("grams"))
        .filter(F.col("grams") > 1)
        .select("bucket")
    )
    return workspace.stage(
        segments.drop("grams").join(
            candidate_buckets.hint("shuffle_hash"), "bucket", "left_semi"
        )
    )


def _split_into_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, segment_arrays = [], []
        for row_index, value in enumerate(batch["data"]):
            data = value.as_py()
            for start in range(0, len(data) - window + 1, _CHUNK_SUFFIXES):
                chunk = data[start : start + _CHUNK_SUFFIXES + window - 1]
                segment_arrays.append(_segment_chunk(chunk, start, window))
                row_indices.append(row_index)
        if segment_arrays:
            docs = batch["doc"].take(
                np.repeat(row_indices, [array.shape[1] for array in segment_arrays])
            )
            yield pa.record_batch(
                [docs, *np.hstack(segment_arrays)], ["doc", *_SEGMENT_COLUMNS]
            )


def _segment_chunk(chunk: bytes, offset: int, window: int) -> np.ndarray:
    """Return a matrix with one row per ``_SEGMENT_COLUMNS`` field and one column per segment.

    ``grams`` counts the positions of the segment's q-gram.
    """
    hashes, gram_size = _hash_qgrams(chunk, window)
    positions = _minimizer_positions(hashes, window - gram_size + 1)
    minimizer_bounds = _run_bounds(positions)
    buckets = hashes[positions[minimizer_bounds[:-1]]].view(np.int64)
    bucket_bounds = _run_bounds(buckets)
    segment_bounds = minimizer_bounds[bucket_bounds]
    checksums = [
        xxhash.xxh3_64_intdigest(chunk[start : end + window - 1])
        for start, end in zip(segment_bounds.tolist(), segment_bounds[1:].tolist())
    ]
    return np.array(
        [
            buckets[bucket_bounds[:-1]],
            np.array(checksums, np.uint64).view(np.int64),
            segment_bounds[:-1] + offset,
            segment_bounds[1:] - segment_bounds[:-1],
            bucket_bounds[1:] - bucket_bounds[:-1],
        ]
    )


def _hash_qgrams(chunk: bytes, window: int) -> tuple[np.ndarray, int]:
    """Return the hash of every q-gram, along with the gram size q."""
    gram_size = min(window, 8)
    hashes = (
        suffix_prefix_keys(chunk, gram_size)[: len(chunk) - gram_size + 1]
        * _ODD_MULTIPLIER
    )
    while 2 * gram_size <= min(window, _GRAM_BYTES):
        hashes ^= hashes >> np.uint64(29)
        hashes = (
            hashes[:-gram_size] * _ODD_MULTIPLIER + hashes[gram_size:]
        ) * _ODD_MULTIPLIER
        gram_size *= 2
    return hashes, gram_size


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties resolve to the leftmost position.
    """
    position_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & position_mask).view(np.int64)


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.concatenate(([True], values[1:] != values[:-1], [True])).nonzero()[0]


def _deduplicate_segments(
    segments: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return each distinct segment with its count (``copies``) and bytes (``content``)."""
    segments_by_doc = (
        segments.groupBy(*_SEGMENT_KEYS, "suffixes")
        .agg(
            F.count("*").alias("copies"), F.min(F.struct("doc", "start")).alias("first")
        )
        .groupBy(F.col("first.doc").alias("doc"))
        .agg(
            F.collect_list(
                F.struct(*_SEGMENT_KEYS, "copies", "suffixes", "first.start")
            ).alias("pieces")
        )
    )
    return texts.join(segments_by_doc.hint("shuffle_hash"), "doc").mapInArrow(
        partial(_extract_segment_bytes, window),
        "bucket bigint, checksum bigint, copies bigint, content binary",
    )


def _extract_segment_bytes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [value.as_buffer() for value in batch["data"]]
        segments = pa.Table.from_struct_array(batch["pieces"].flatten())
        segments = segments.append_column(
            "owner", pc.list_parent_indices(batch["pieces"])
        )
        for segment_batch in segments.to_batches(max_chunksize=10_000):
            locations = [
                segment_batch[name].to_numpy().tolist()
                for name in ("owner", "start", "suffixes")
            ]
            contents = [
                texts[row_index].slice(start, num_suffixes + window - 1).to_pybytes()
                for row_index, start, num_suffixes in zip(*locations)
            ]
            columns = [*_SEGMENT_KEYS, "copies"]
            yield pa.record_batch(
                [
                    *segment_batch.select(columns).columns,
                    pa.array(contents, pa.binary()),
                ],
                [*columns, "content"],
            )


def _find_repeated_suffixes(
    contents: DataFrame, window: int, max_bucket_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return each distinct segment's suffix ranges (``first`` to ``last``) with repeated windows."""

    def refine(shard: pa.Table) -> pa.Table:
        return _refine_buckets(shard, window)

    total_bytes = F.sum(F.length("content")).alias("size")
    bucket_sizes = contents.groupBy("bucket").agg(total_bytes)
    oversized_buckets = workspace.stage(
        bucket_sizes.filter(F.col("size") > max_bucket_bytes)
    )
    oversized_keys = broadcast_if_small(oversized_buckets.select("bucket"))
    num_shards = math.ceil((contents.agg(total_bytes).first()[0] or 1) / _SHARD_BYTES)
    repeats = (
        contents.join(oversized_keys, "bucket", "left_anti")
        .groupBy(F.pmod(F.xxhash64("bucket"), F.lit(num_shards)))
        .applyInArrow(refine, _REPEATS_SCHEMA)
    )
    if not oversized_buckets.isEmpty():
        oversized_contents = contents.join(oversized_keys, "bucket", "left_semi")
        repeats = repeats.unionByName(
            _split_by_window(oversized_contents, window, workspace)
        )
    return workspace.stage(repeats)


def _refine_buckets(shard: pa.Table, window: int) -> pa.Table:
    lengths = pc.binary_length(shard["content"]).to_numpy()
    ends = np.cumsum(lengths)
    segment_ids = np.repeat(np.arange(len(lengths)), lengths - window + 1)
    suffixes = np.arange(len(segment_ids)) + segment_ids * (window - 1)
    buckets = bucket_pointers(b"".join(shard["content"].to_pylist()), window)[suffixes]
    is_repeated = np.zeros(ends[-1] + len(lengths) + 1, bool)
    # A padding element before each segment prevents ranges from merging across segments.
    is_repeated[suffixes + segment_ids + 1] = (
        np.bincount(buckets, shard["copies"].to_numpy()[segment_ids])[buckets] > 1
    )
    bounds = np.flatnonzero(is_repeated[1:] != is_repeated[:-1])
    starts = ends - lengths + np.arange(len(lengths))
    range_segment_ids = np.searchsorted(starts, bounds[::2], side="right") - 1
    return (
        shard.select(_SEGMENT_KEYS)
        .take(range_segment_ids)
        .append_column("first", pa.array(bounds[::2] - starts[range_segment_ids]))
        .append_column("last", pa.array(bounds[1::2] - starts[range_segment_ids] - 1))
    )


def _split_by_window(
    contents: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Fully refine buckets in one step by grouping their suffixes on the full window."""
    offsets = F.sequence(F.lit(0), F.length("content") - window)
    suffixes = contents.withColumn("first", F.explode(offsets)).select(
        *_SEGMENT_KEYS,
        "copies",
        "first",
        F.unhex(F.md5(F.substring("content", F.col("first") + 1, window))).alias(
            "window"
        ),
    )
    repeated = workspace.stage(
        suffixes.groupBy("window")
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("first")
    return (
        suffixes.join(repeated, "window", "left_semi")
        .withColumn("range", F.col("first") - F.dense_rank().over(segment_window))
        .groupBy(*_SEGMENT_KEYS, "range")
        .agg(F.min("first").alias("first"), F.max("first").alias("last"))
        .drop("range")
    )


def _merge_spans(repeats: DataFrame, window: int) -> DataFrame:
    """Merge each document's repeated windows into maximal byte ``spans``."""
    doc_window = Window.partitionBy("doc").orderBy("begin")
    is_span_start = F.col("begin") > F.lag("end", default=-1).over(doc_window)
    return (
        repeats.select(
            "doc",
            (F.col("start") + F.col("first")).alias("begin"),
            (F.col("start") + F.col("last") + window).alias("end"),
        )
        .withColumn("opens", is_span_start)
        .withColumn("span", F.count_if("opens").over(cumulative_frame(doc_window)))
        .groupBy("doc", "span")
        .agg(
            F.struct(F.min("begin").alias("begin"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(data: bytes, removed: list[dict]) -> bytes:
        bounds = [0, *[bound for span in removed for bound in span.values()], len(data)]
        return b"".join(
            data[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        (
            strip_spans(text.as_py(), ranges.as_py())
            for text, ranges in zip(texts, spans)
        ),
        pa.binary(),
    )
