"""Detect benchmark contamination in documents using only built-in Spark functions.

Each document is split into item-sized word windows, which are fingerprinted with SimHash.
Multi-index hashing over bit blocks finds every item window within the Hamming radius (Norouzi et
al., CVPR 2012). Each candidate is then verified against the text by weighted shingle containment.

Document windows are strided. To compensate, items are indexed at every offset, with windows
slightly shorter than the item, so any copy of an item fully contains at least one document window.

An edit can push every window of a copy outside the radius, so documents are also searched for each
item's *anchors*: a subset of its shingles such that any sufficiently similar passage contains one.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvault.llm.findings import join_findings
from tallyvault.llm.rows import (
    doc_key,
    keyed_texts,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyvault.llm.workspace import Workspace
from tallyvault.operators.skew import broadcast_if_small
from tallyvault.sources.folders import stage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 7

# A line with at least this many words identifies its item, e.g. a question without its answer.
MIN_LINE_WORDS = 11

# Each item uses the largest window size that fits it at the given stride. Sizes are odd to avoid
# tied SimHash votes, and below 127 words, the limit of the one-byte counter used for each bit.
WINDOW_WORDS = (1, 3, 7, 11, 15, 19, 23, 31, 39, 47, 63)
MAX_STRIDE = 4

# Words of up to this many bytes are hashed together with the next word. Otherwise stop words such
# as "the" would dominate the fingerprint and make unrelated windows look similar.
SHORT_WORD_BYTES = 3

# Index rows probed in each pass over the documents; small enough to broadcast.
INDEX_ROWS_PER_PASS = 800_000

# Extend a candidate passage on each side by this fraction of the item length to allow insertions.
_MARGIN = 0.2

# Round similarities to this many decimal places so results don't depend on summation order.
_DIGITS = 9

_BITS = 64
_MIN_BLOCKS = 4
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = RADIUS,
    min_line_words: int = MIN_LINE_WORDS,
) -> DataFrame:
    """Return all rows with a ``leaks`` column listing the best match for each benchmark item found.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are lower-cased runs of letters and
    digits. Each leak has an ``item_id``, a ``start`` (the zero-based word offset of the first shared
    shingle) and a ``similarity``: the fraction of the item's shingles in the passage, weighted by
    IDF across items to discount common wording. Exact copies are always found. Edited copies that
    reach ``min_similarity`` are found regardless of ``radius``, unless the inserted words exceed a
    fifth of the item's length.

    Lines of at least ``min_line_words`` that are unique to one item are also matched separately. A
    leak's ``length`` is the word count of the match: the item, or else its longest matched line.

    Items shorter than one shingle, null texts and empty texts never match. Duplicate items count
    once, and a null ``item_id`` is reported as null. An empty benchmark produces no leaks, and
    empty input produces empty output. See ``tallyvault.llm.rows`` for other edge cases.

    There are too many windows to shuffle, so the index is broadcast in size-checked batches of about
    1,500 items. For very large benchmarks use a radius of 3, which fits 17 times as many per batch.
    """
    if shingle_words < 2 or not 0 <= radius < _BITS or not 0 < min_similarity <= 1:
        raise ValueError(
            "needs shingle_words >= 2, radius in 0..63 and min_similarity in (0, 1]"
        )
    texts = keyed_texts(docs)
    item_id = F.col("item.doc_id").alias("item_id")
    leak = F.struct(item_id, F.col("first").alias("start"), "length", "similarity")
    with Workspace(docs.sparkSession) as workspace:
        search_items = _build_search_items(benchmark, min_line_words)
        items = workspace.stage(search_items.filter(F.size("words") >= shingle_words))
        shingle_weights = _compute_shingle_weights(items, shingle_words, workspace)
        anchors = workspace.stage(
            _select_anchors(items, shingle_weights, shingle_words, min_similarity)
        )
        candidates = workspace.stage(
            find_simhash_candidates(texts, items, radius, workspace)
            .unionByName(
                _find_anchor_candidates(texts, anchors, shingle_words, workspace)
            )
            .distinct()
        )
        scored_candidates = _score_candidates(
            texts, candidates, shingle_weights, shingle_words
        )
        leaks = stage(
            scored_candidates.filter(F.col("similarity") >= min_similarity)
            .groupBy("doc", item_id)
            .agg(
                F.max_by(leak, F.struct("length", "similarity", -F.col("first"))).alias(
                    "leak"
                )
            )
        )
    leaks_per_doc = leaks.groupBy("doc").agg(
        F.sort_array(F.collect_list("leak")).alias("leaks")
    )
    joined = join_findings(
        pack_rows(docs, doc_key()), leaks_per_doc, leaks.count(), "left"
    )
    return unpack_rows(joined, leaks=F.coalesce("leaks", F.array()))


def tokenize_words(text: Column) -> Column:
    """Tokenize text into lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_search_items(benchmark: DataFrame, min_line_words: int) -> DataFrame:
    """Return the ``item`` key (with its id) and ``words`` of each item and each long unique line."""
    items = benchmark.select(
        F.col("item_id").alias("doc_id"), text_or_empty().alias("text")
    )
    unique_lines = (
        items.withColumn("text", F.explode(F.split("text", "\n")))
        .filter(F.size(tokenize_words(F.col("text"))) >= min_line_words)
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"))
        .filter(F.col("doc_id").eqNullSafe(F.col("last_id")))
        .drop("last_id")
    )
    search_items = items.unionByName(unique_lines).distinct()
    return search_items.select(
        doc_key().alias("item"), tokenize_words(F.col("text")).alias("words")
    )


def find_simhash_candidates(
    texts: DataFrame, items: DataFrame, radius: int, workspace: Workspace
) -> DataFrame:
    """Return ``doc``, ``item``, item ``length`` and ``start`` for window pairs within the radius.

    ``start`` is the word offset in the document at which the item would begin.
    """
    length = F.size("words")
    min_length = items.agg(F.min(length)).first()[0] or 2
    stride = min(MAX_STRIDE, min_length // 2)
    window_size = F.array_max(
        F.filter(F.lit(list(WINDOW_WORDS)), lambda n: n + stride <= length)
    )
    sized_items = items.withColumns({"length": length, "fitting": window_size})
    sizes = sorted(
        size for (size,) in sized_items.select("fitting").distinct().collect()
    ) or [1]

    index = workspace.stage(
        window_fingerprints(sized_items, sizes, stride=1)
        .filter(F.col("size") == F.col("fitting"))
        .select(
            "item",
            "length",
            F.col("start").alias("offset"),
            F.col("fingerprint").alias("indexed"),
            F.explode(_block_keys(radius, with_neighbours=True)).alias("key"),
        )
    )
    tokenized = texts.select("doc", tokenize_words(F.col("text")).alias("words"))
    keys = F.explode(_block_keys(radius, with_neighbours=False))
    probes = window_fingerprints(tokenized, sizes, stride).withColumn("key", keys)
    within_radius = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("indexed"))) <= radius
    )
    return _probe_index(probes, index, within_radius, workspace)


def _select_anchors(
    items: DataFrame,
    shingle_weights: DataFrame,
    shingle_words: int,
    min_similarity: float,
) -> DataFrame:
    """Return the ``offset`` and ``key`` of each item's anchor shingles (prefix filtering).

    Shingles are selected by descending weight until the rest sum to less than ``min_similarity``.
    """
    weight_window = Window.partitionBy("item").orderBy("share", "shingle")
    top_shingles = shingle_weights.withColumn(
        "left", F.sum("share").over(weight_window)
    ).filter(F.col("left") >= min_similarity - 10**-_DIGITS)
    shingles_with_keys = F.arrays_zip(
        _shingle_checksums("words", shingle_words).alias("shingle"),
        _shingle_keys("words", shingle_words).alias("key"),
    )
    length = F.size("words").alias("length")
    return (
        items.select(
            "item", length, F.posexplode(shingles_with_keys).alias("offset", "both")
        )
        .select("item", "length", "offset", "both.*")
        .join(top_shingles, ["item", "shingle"], "left_semi")
        .drop("shingle")
    )


def _find_anchor_candidates(
    texts: DataFrame, anchors: DataFrame, shingle_words: int, workspace: Workspace
) -> DataFrame:
    """Return candidates for every anchor match, in the schema of ``find_simhash_candidates``."""
    tokenized = texts.select("doc", tokenize_words(F.col("text")).alias("words"))
    keys = F.posexplode(_shingle_keys("words", shingle_words)).alias("start", "key")
    return _probe_index(tokenized.select("doc", keys), anchors, F.lit(True), workspace)


def _probe_index(
    probes: DataFrame, index: DataFrame, is_match: Column, workspace: Workspace
) -> DataFrame:
    """Join probes to the index on ``key``, one index batch at a time, and return the candidates."""
    n_batches = max(1, math.ceil(index.count() / INDEX_ROWS_PER_PASS))

    def probe_batch(batch_id: int) -> DataFrame:
        index_batch = index.filter(
            F.pmod(F.xxhash64("item"), F.lit(n_batches)) == batch_id
        )
        return workspace.stage(
            probes.join(broadcast_if_small(index_batch), "key")
            .filter(is_match)
            .select(
                "doc",
                "item",
                "length",
                (F.col("start") - F.col("offset")).alias("start"),
            )
            .distinct()
        )

    return reduce(DataFrame.unionByName, map(probe_batch, range(n_batches)))


def window_fingerprints(
    rows: DataFrame, sizes: Sequence[int], stride: int
) -> DataFrame:
    """Explode ``words`` into one row per window, with its ``start``, ``size`` and ``fingerprint``.

    The 64 SimHash vote counters are packed into the bytes of eight longs (*lanes*). Longer windows
    reuse the counts of shorter ones with the same start, and Spark evaluates the shared sums once.
    """
    lanes, fingerprints = [F.lit(0)] * 8, []
    for prev_size, size in zip([0, *sizes], sizes):
        for lane in range(8):
            votes_sql = " + ".join(
                f"(shiftright(ahead[{word_idx}], {lane}) & {_LOW_BIT_OF_EACH_BYTE})"
                for word_idx in range(prev_size, size)
            )
            lanes[lane] = lanes[lane] + F.expr(votes_sql)
        fingerprints.append(_majority_bits(lanes, size))

    def hash_word(word: Column, pos: Column) -> Column:
        is_short = F.octet_length(word) <= SHORT_WORD_BYTES
        return F.xxhash64(word, F.when(is_short, F.get("words", pos + 1)))

    other_cols = [name for name in rows.columns if name != "words"]
    padding = F.array_repeat(F.lit(0).cast("long"), sizes[-1])
    hashes = F.concat(F.transform(F.coalesce("words", F.array()), hash_word), padding)
    n_words = F.size("hashes") - sizes[-1]
    starts = F.sequence(
        F.lit(0), F.greatest(n_words - sizes[0], F.lit(0)), F.lit(stride)
    )
    # Projecting this lambda with the sums keeps them out of whole-stage codegen, so they compile to
    # many small methods. One large method would exceed the JIT limit and run several times slower.
    valid_sizes = F.filter(F.lit(list(sizes)), lambda size: size <= F.col("room"))
    return (
        rows.select(*other_cols, hashes.alias("hashes"))
        .withColumn("start", F.explode(starts))
        .withColumn("room", n_words - F.col("start"))
        .withColumn("ahead", F.slice("hashes", F.col("start") + 1, sizes[-1]))
        .select(
            *other_cols,
            "start",
            valid_sizes.alias("sizes"),
            F.array(*fingerprints).alias("all"),
        )
        .select("*", F.posexplode_outer("sizes").alias("rung", "size"))
        .filter(F.col("rung").isNotNull())
        .select(
            *other_cols,
            "start",
            "size",
            F.col("all")[F.col("rung")].alias("fingerprint"),
        )
    )


def _majority_bits(lanes: Sequence[Column], n_votes: int) -> Column:
    """Set each bit that has a majority of votes. With the bias, only those counters reach 64."""
    bias = (63 - n_votes // 2) * _LOW_BIT_OF_EACH_BYTE
    bits = [
        F.shiftleft(
            F.shiftright(counters + bias, 6).bitwiseAND(_LOW_BIT_OF_EACH_BYTE), lane
        )
        for lane, counters in enumerate(lanes)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _block_keys(radius: int, with_neighbours: bool) -> Column:
    """Build a window's multi-index keys, each packing the window size, block number and block bits.

    With more than ``radius / 2`` blocks, two fingerprints within the radius differ by at most one
    bit in some block. Only the index therefore needs one-bit neighbours, and each window probes once
    per block. With more than ``radius`` blocks, one matches exactly and no neighbours are needed.
    """
    n_blocks = max(_MIN_BLOCKS, radius // 2 + 1)
    width = _BITS // n_blocks
    masks = [0, *(1 << bit for bit in range(width))]
    keys = [
        F.shiftright("fingerprint", block * width).bitwiseAND((1 << width) - 1)
        + F.shiftleft(F.col("size").cast("long") * n_blocks + block, width)
        for block in range(n_blocks)
    ]
    if not with_neighbours or radius < n_blocks:
        return F.array(*keys)
    return F.flatten(
        F.transform(
            F.array(*keys),
            lambda key: F.array(*[key.bitwiseXOR(mask) for mask in masks]),
        )
    )


def _shingle_keys(words_col: str, length: int) -> Column:
    """Like ``_shingle_checksums``, but return 64-bit hashes cheap enough for the whole corpus."""

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            *[F.col(words_col)[start + offset] for offset in range(length)]
        )

    starts = F.sequence(F.lit(0), F.size(words_col) - length)
    return F.when(F.size(words_col) >= length, F.transform(starts, hash_shingle))


def _shingle_checksums(words_col: str, length: int) -> Column:
    """Return a fixed-size 128-bit checksum for each shingle of an array column."""

    def checksum_shingle(start: Column) -> Column:
        return F.unhex(F.md5(F.array_join(F.slice(words_col, start, length), " ")))

    starts = F.sequence(F.lit(1), F.size(words_col) - length + 1)
    return F.when(F.size(words_col) >= length, F.transform(starts, checksum_shingle))


def _compute_shingle_weights(
    items: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return each ``item`` and ``shingle`` with ``share``, its IDF weight normalised per item."""
    distinct_shingles = F.array_distinct(_shingle_checksums("words", length))
    shingles = items.select("item", F.explode(distinct_shingles).alias("shingle"))
    idf = F.log1p(items.count() / F.count("*"))
    weights = workspace.stage(shingles.groupBy("shingle").agg(idf.alias("weight")))
    normalised_weight = F.col("weight") / F.sum("weight").over(
        Window.partitionBy("item")
    )
    return workspace.stage(
        shingles.join(weights, "shingle").select(
            "item", "shingle", normalised_weight.alias("share")
        )
    )


def _score_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    shingle_weights: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Compute ``similarity`` and the ``first`` match offset for candidates with a shared shingle."""
    candidates_per_doc = candidates.groupBy("doc").agg(
        F.collect_list(F.struct("item", "length", "start")).alias("candidates")
    )

    def with_passage(candidate: Column) -> Column:
        start = candidate["start"]
        length = candidate["length"]
        margin = F.ceil(length * _MARGIN).cast("int")
        passage_start = F.greatest(start - margin, F.lit(0))
        passage = F.slice(
            "words", passage_start + 1, start + length + margin - passage_start
        )
        return candidate.withField("begin", passage_start).withField("passage", passage)

    return (
        join_findings(texts, candidates_per_doc, candidates.count(), "inner")
        .select("doc", tokenize_words(F.col("text")).alias("words"), "candidates")
        .select("doc", F.inline(F.transform("candidates", with_passage)))
        .select(
            "*",
            F.posexplode(_shingle_checksums("passage", shingle_words)).alias(
                "pos", "shingle"
            ),
        )
        .join(broadcast_if_small(shingle_weights), ["item", "shingle"])
        .groupBy(*candidates.columns, "shingle", "share")
        .agg(F.min(F.col("begin") + F.col("pos")).alias("first"))
        .groupBy(*candidates.columns)
        .agg(
            F.min("first").alias("first"),
            F.round(F.sum("share"), _DIGITS).alias("similarity"),
        )
    )
