"""A corpus-wide character n-gram model, stored in a fixed-size lookup table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvault.llm.rows import text_or_empty

# Characters map to 32 symbols: a word boundary, a-z, one for digits and special characters, and
# four for non-ASCII characters. The model therefore has 32 ** 4 entries (4 MB) for any corpus.
SYMBOLS = 32
ORDER = 4
BOUNDARY = 0

_MARK, _FIRST_WIDE = 27, 28
_ASCII = 128
_CHARS_PER_BATCH = 1 << 20


def symbol_of(char: str) -> int:
    """Map a lowercase character to its symbol id."""
    if not char.isascii():
        return _FIRST_WIDE + ord(char) % 4
    if char.islower():
        return ord(char) - ord("a") + 1
    return _MARK if char.isdigit() or char in "#$%&*+@|" else BOUNDARY


def train_char_model(docs: DataFrame, prior_weight: float = 8.0) -> np.ndarray:
    """Return -log P(last symbol | context) in nats for each n-gram, indexed in base ``SYMBOLS``.

    Every character of every text is counted, and Spark aggregates the counts. Contexts are
    truncated at the start of the word and left-padded with ``BOUNDARY``. Each distribution is
    smoothed toward the next lower order, weighted as ``prior_weight`` pseudo-counts.
    """
    totals = (
        docs.select(F.lower(F.make_valid_utf8(text_or_empty())).alias("text"))
        .mapInArrow(_count_ngrams, "gram bigint, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    ngrams = totals["gram"].to_numpy()
    for lookback in range(1, ORDER):
        is_boundary = ngrams // SYMBOLS**lookback % SYMBOLS == BOUNDARY
        ngrams = np.where(is_boundary, ngrams % SYMBOLS**lookback, ngrams)
    counts = np.bincount(ngrams, totals["count"].to_numpy(), SYMBOLS**ORDER)
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        observed = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
        probs = (observed + prior_weight * probs) / (
            observed.sum(-1, keepdims=True) + prior_weight
        )
    return -np.log(probs).astype(np.float32).ravel()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol_lookup = np.array(
        [symbol_of(chr(code)) for code in range(_ASCII + 4)], np.int32
    )
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    for batch in batches:
        for value in batch["text"]:
            text = f"{' ' * (ORDER - 1)}{value.as_py()} "
            for start in range(0, len(text) - ORDER + 1, _CHARS_PER_BATCH):
                chunk = text[start : start + _CHARS_PER_BATCH + ORDER - 1]
                code_points = np.frombuffer(chunk.encode("utf-32-le"), "<i4")
                symbols = symbol_lookup.take(
                    np.minimum(code_points, code_points & 3 | _ASCII)
                )
                ngrams = symbols[: 1 - ORDER]
                for offset in range(1, ORDER):
                    ngrams = ngrams * SYMBOLS + symbols[offset : offset + len(ngrams)]
                np.add.at(counts, ngrams, 1)
    observed_ngrams = np.flatnonzero(counts)
    yield pa.record_batch([observed_ngrams, counts[observed_ngrams]], ["gram", "count"])
