"""Apply quality rules to documents and flag hosts with high failure rates.

A host's failure rate is unreliable when it has few documents. Each rule's rates are therefore
shrunk towards a beta prior fitted to all hosts (empirical Bayes), which avoids blocking a host on
the basis of a small sample.
"""

from collections import Counter
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.llm.rows import text_or_empty
from tallyvault.operators.skew import broadcast_if_small
from tallyvault.sources.folders import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_PERCENT = 25
MAX_DUP_LINE_PERCENT = 60
MAX_CAPITALS_PERCENT = 60
MEAN_WORD_CHARS = (2, 15)

MAX_HOST_FAILURE_RATE = 0.5

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTHS = (5.0, 1_000.0)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
)

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def rule_failures() -> dict[str, Column]:
    """Map each rule name to a predicate on ``METRIC_COLUMNS`` that is true if a document fails."""
    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    return {
        "too_short": n_words < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words,
        "symbols": 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * n_words,
        "duplicate_lines": 100 * F.col("n_dup_lines")
        > MAX_DUP_LINE_PERCENT * F.col("n_lines"),
        "capitals": 100 * F.col("n_capital_words") > MAX_CAPITALS_PERCENT * n_words,
        "word_length": ~n_chars.between(
            MEAN_WORD_CHARS[0] * n_words, MEAN_WORD_CHARS[1] * n_words
        ),
    }


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Return ``doc_id``, ``host``, the ``METRIC_COLUMNS`` and the check results for each input row.

    ``failed_rules`` lists the rules the document fails. ``host_failure_rate`` is its host's
    smoothed rate of failing any rule, and ``host_blocked`` is true if that rate exceeds
    ``max_failure_rate``. ``kept`` is true if both the document and its host pass. The ``host``
    argument names the input column containing the domain.

    Null and empty texts have no words and fail ``too_short``. A document with a null host gets a
    null rate and is evaluated on the document rules alone. Duplicate rows are counted separately,
    null ids are preserved, extra columns are ignored, and empty input produces empty output. Texts
    are read once and never shuffled.
    """
    metrics_udf = F.arrow_udf(
        _compute_metrics_batch, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    )
    failed_rules = [
        F.when(condition, name) for name, condition in rule_failures().items()
    ]
    doc_metrics = stage(
        docs.select(
            "doc_id",
            F.col(host).alias("host"),
            metrics_udf(text_or_empty().cast("binary")).alias("measures"),
        )
        .select("doc_id", "host", "measures.*")
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
    )
    overall_rates = host_failure_rates(doc_metrics).filter(F.col("rule") == "any")
    host_rates = stage(
        overall_rates.select("host", F.col("rate").alias("host_failure_rate"))
    )
    is_blocked = F.coalesce(F.col("host_failure_rate") > max_failure_rate, F.lit(False))
    return doc_metrics.join(broadcast_if_small(host_rates), "host", "left").select(
        *doc_metrics.columns,
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        ((F.size("failed_rules") == 0) & ~is_blocked).alias("kept"),
    )


def host_failure_rates(evaluated_docs: DataFrame) -> DataFrame:
    """Compute ``documents``, ``failures`` and the smoothed ``rate`` per ``host`` and ``rule``.

    The input must have ``host`` and ``failed_rules``. The output includes an aggregate "any" rule.
    Each rule's beta prior is fitted by the method of moments, with hosts weighted equally so that
    the largest can't dominate it.
    """
    conditions = {
        name: F.array_contains("failed_rules", name) for name in rule_failures()
    }
    conditions["any"] = F.size("failed_rules") > 0
    host_counts = stage(
        evaluated_docs.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
        .unpivot(["host", "documents"], list(conditions), "rule", "failures")
    )
    observed_rate = F.col("failures") / F.col("documents")
    mean = F.col("prior_mean")
    # The variance of observed rates is mean * (1 - mean) * (noise + (1 - noise) / (strength + 1)).
    overdispersion = F.try_divide("variance", mean * (1 - mean)) - F.col("noise")
    fitted_strength = F.when(
        overdispersion > 0, (1 - F.col("noise")) / overdispersion - 1
    )
    clamped_strength = F.greatest(
        F.lit(PRIOR_STRENGTHS[0]), F.least(F.lit(PRIOR_STRENGTHS[1]), fitted_strength)
    )
    priors = (
        host_counts.groupBy("rule")
        .agg(
            F.avg(observed_rate).alias("prior_mean"),
            F.var_samp(observed_rate).alias("variance"),
            F.avg(1 / F.col("documents")).alias("noise"),
        )
        .select("rule", mean, clamped_strength.alias("prior_strength"))
    )
    strength = F.col("prior_strength")
    smoothed_rate = (F.col("failures") + mean * strength) / (
        F.col("documents") + strength
    )
    return host_counts.join(F.broadcast(priors), "rule").withColumn(
        "rate", F.round(smoothed_rate, 9)
    )


def _compute_metrics_batch(texts: pa.Array) -> pa.Array:
    metrics_type = pa.struct([(name, pa.int64()) for name in METRIC_COLUMNS])
    return pa.array([_compute_metrics(text.as_py()) for text in texts], metrics_type)


def _compute_metrics(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _SPACES_AND_CONTINUATIONS)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_lines": len(lines),
        "n_capital_words": sum(map(bytes.isupper, words)),
    }


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    """Count the words covered by trigrams that occur more than once."""
    trigrams = list(zip(words, islice(words, 1, None), islice(words, 2, None)))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )
