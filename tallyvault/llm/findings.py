"""Join sparse per-document findings back to the full table while shuffling as few texts as possible."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.operators import skew
from tallyvault.sources.folders import stage

# The prefilter is a blocked Bloom filter, stored as a table of at most this many 64-bit words.
SIEVE_WORDS = 1_000_000

# At this many ids per word, half of all rows pass the Bloom filter and it is no longer worthwhile.
MAX_IDS_PER_WORD = 32

_BITS_PER_ID = 3


def join_findings(
    rows: DataFrame, findings: DataFrame, max_findings: int, how: str
) -> DataFrame:
    """Join ``rows`` to ``findings`` on ``doc`` with an "inner", "left" or "left_anti" join.

    Small findings tables are broadcast. For larger ones, a fixed-size Bloom filter is broadcast and
    only the rows that pass it are shuffled. If the filter would be saturated, all rows are shuffled.
    ``max_findings`` is an upper bound on the findings count; it affects the plan, never the result.
    """
    if max_findings <= skew.MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(findings), "doc", how)
    if max_findings > MAX_IDS_PER_WORD * SIEVE_WORDS:
        return rows.join(findings, "doc", how)
    candidates, unmatched = prefilter_by_findings(rows, findings)
    joined = candidates.join(findings, "doc", how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def prefilter_by_findings(
    rows: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter on ``doc``."""
    doc_hash = F.xxhash64("doc.doc_id")

    def build_bit_mask(hash_idx: int) -> Column:
        bit_pos = F.shiftright(doc_hash, 58 - 6 * hash_idx).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_pos)

    word_idx = F.pmod(doc_hash, F.lit(SIEVE_WORDS))
    mask = reduce(lambda a, b: a.bitwiseOR(b), map(build_bit_mask, range(_BITS_PER_ID)))
    bloom_filter = stage(
        findings.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = (word_idx == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        rows.join(F.broadcast(bloom_filter), might_match, how)
        for how in ("left_semi", "left_anti")
    )
