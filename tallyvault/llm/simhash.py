"""Group near-duplicates by exact, tiled comparison of SimHash fingerprints.

Fingerprints whose popcounts differ by more than the Hamming radius can't match. Distinct
fingerprints are therefore packed into tiles by popcount, and only tiles with similar popcounts are
compared, using XOR and bit count. Exact duplicates add no comparisons.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.llm.components import find_connected_components
from tallyvault.llm.findings import join_findings
from tallyvault.llm.rows import doc_key, pack_rows, unpack_rows, text_or_empty
from tallyvault.llm.workspace import Workspace
from tallyvault.operators.skew import broadcast_if_small
from tallyvault.sources.folders import stage

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42

# Target number of fingerprints per tile and per shard. Tiles are compared only within a shard.
TILE_SIZE = 4_096
SHARD_SIZE = 65_536

_BITS = 64

# Limit per-task array sizes: shingle hashes accumulated per batch, and pairs compared per batch.
_VOTES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 16


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash, setting each bit that is set in over half its XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    Text shorter than ``shingle_words`` words forms one shingle. Null text or text with no words
    has fingerprint 0.
    """

    def compute_simhash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(value.as_py() or b"", shingle_words) for value in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return F.arrow_udf(compute_simhash_batch, "long")(text.cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the smallest id in the connected component, and is null only if all its ids are null. Null and
    empty texts have fingerprint 0 and are matched as usual. Duplicate rows are preserved, extra
    columns are ignored, and empty input produces empty output. ``tile_size`` and ``shard_size``
    don't affect the result.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, radius, tile_size, shard_size
    )
    return members.select(
        "doc.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept. Ties on both id and text are broken arbitrarily.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, radius, TILE_SIZE, SHARD_SIZE
    )
    duplicates = stage(
        members.groupBy("doc", (F.col("doc") == F.col("keeper")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    packed = pack_rows(docs, doc_key())
    tied_keys = duplicates.filter("stays")
    deduplicated = join_findings(packed, duplicates, duplicates.count(), "left_anti")
    if not tied_keys.isEmpty():
        resolved_ties = packed.join(
            broadcast_if_small(tied_keys), "doc", "left_semi"
        ).dropDuplicates(["doc"])
        deduplicated = deduplicated.unionByName(resolved_ties)
    return unpack_rows(deduplicated)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int, shard_size: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and its group's canonical document, ``keeper``."""
    if shingle_words < 1 or not 0 <= radius < _BITS:
        raise ValueError("shingle_words must be positive, and radius between 0 and 63")
    doc_fingerprints = stage(
        docs.select(
            doc_key(), fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col("doc.doc_id").isNull().alias("lacks_id"), "doc")
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = workspace.stage(
            doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges = build_fingerprint_edges(
            fingerprints, workspace, radius, tile_size, shard_size
        )
        roots = find_connected_components(edges, workspace).withColumnRenamed(
            "node", "fingerprint"
        )
        components = workspace.stage(
            fingerprints.join(roots, "fingerprint", "left").withColumn(
                "root", F.coalesce("root", "fingerprint")
            )
        )
        canonical_docs = workspace.stage(
            components.groupBy("root").agg(F.min("first")["doc"].alias("keeper"))
        )
        groups = stage(
            components.join(canonical_docs, "root").select("fingerprint", "keeper")
        )
    return doc_fingerprints.join(groups, "fingerprint")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    workspace: Workspace,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as all pairs within ``radius``.

    The input fingerprints must be distinct. Each pair of tiles emits a spanning forest of its
    matches rather than every matching pair.
    """
    bucket_keys = ["table", "shard", "ones"]
    sharded = _shard_fingerprints(
        fingerprints.select("fingerprint"), radius, shard_size
    ).withColumn("ones", F.bit_count("fingerprint"))
    tile_counts = sharded.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    buckets = broadcast_if_small(workspace.stage(tile_counts))
    tiles = workspace.stage(
        sharded.join(buckets, bucket_keys)
        .groupBy(*bucket_keys, F.pmod(F.hash("fingerprint"), "tiles").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("right"))
    )
    probe_tiles = (
        tiles.select(
            "table",
            "shard",
            F.struct("ones", "tile").alias("own"),
            F.col("right").alias("left"),
            F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
        )
        .join(buckets, bucket_keys)
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .filter(F.struct("ones", "tile") >= F.col("own"))
    )
    pairs = probe_tiles.join(tiles.hint("shuffle_hash"), [*bucket_keys, "tile"]).select(
        "left", "right"
    )
    return pairs.mapInArrow(partial(_compare_tiles, radius), "a bigint, b bigint")


def _shard_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Partition fingerprints into shards to avoid a quadratic number of comparisons.

    With the bits split into ``radius + m`` blocks, two matching fingerprints agree on at least
    ``m`` blocks. Building one table per combination of ``m`` blocks, sharded by those bits,
    guarantees that they share a shard in some table. ``m`` is chosen to minimize the estimated
    comparisons; for inputs of only a few shards it is 0, which gives a single shard.
    """
    total = max(fingerprints.count(), 1)

    def estimate_comparisons(n_key_blocks: int) -> float:
        key_bits = _BITS * n_key_blocks // max(radius + n_key_blocks, 1)
        return math.comb(radius + n_key_blocks, n_key_blocks) * max(
            shard_size, total / 2**key_bits
        )

    n_key_blocks = min(range(5), key=estimate_comparisons)
    n_blocks = max(radius + n_key_blocks, 1)
    masks = [
        sum(1 << bit for bit in range(_BITS) if bit % n_blocks in key_blocks)
        for key_blocks in combinations(range(n_blocks), n_key_blocks)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = F.array(
        *[F.xxhash64(F.col("fingerprint").bitwiseAND(mask)) for mask in signed_masks]
    )
    return fingerprints.select(
        "fingerprint", F.posexplode(keys).alias("table", "key")
    ).select(
        "fingerprint",
        "table",
        F.pmod("key", F.lit(math.ceil(total / shard_size))).alias("shard"),
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            nodes, roots = _build_spanning_forest(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            if len(nodes):
                yield pa.record_batch([nodes, roots], ["a", "b"])


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of two tiles' matches as arrays of fingerprints and their roots."""
    nodes = np.concatenate([left, right])
    roots = np.arange(len(nodes))
    batch_size = max(1, _PAIRS_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        differing_bits = (left[start : start + batch_size, None] ^ right).view(
            np.uint64
        )
        distances = np.bitwise_count(differing_bits)
        if distances.min() <= radius:
            left_indices, right_indices = np.nonzero(distances <= radius)
            roots = _union_components(
                roots, left_indices + start, right_indices + len(left)
            )
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
