"""Toxicity scoring on deobfuscated text.

Scores come from a logistic regression over word stems. There is no hand-curated word list: the
stems and their weights are learned from labelled documents in any language.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.llm.char_model import train_char_model
from tallyvault.llm.deobfuscation import make_deobfuscator
from tallyvault.llm.rows import pack_rows, unpack_rows, text_or_empty
from tallyvault.llm.workspace import Workspace
from tallyvault.operators.skew import broadcast_if_within_limit

# Texts scoring at or above this threshold are classified as toxic.
TOXIC_SCORE = 0.5

MAX_EXAMPLES = 20_000
MAX_STEMS = 1_000

# Stems are word prefixes of these lengths, counting the word's trailing space.
STEM_CHARS = range(4, 10)

# The minimum log-likelihood ratio (LLR) for selecting a stem, and the LLR giving 0.5 confidence.
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_HALF_CONFIDENCE_LLR = 30.0

_RIDGE_PENALTY = 0.1
_FITTING_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation and logistic regression weights for scoring."""

    characters: np.ndarray
    stems: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The classifier is fitted on at most
    ``max_examples`` labelled rows, sampled by a hash of the id, using at most ``MAX_STEMS`` stems.
    Only stem counts are collected to the driver. Labels with nulls or no matching document are
    ignored, and conflicting labels resolve to toxic. Without toxic examples, no score reaches 0.5.
    """
    char_model = train_char_model(docs)
    char_model_bc = docs.sparkSession.sparkContext.broadcast(char_model)
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.stage(
            _sample_training_examples(docs, labels, max_examples, workspace).select(
                "toxic",
                _deobfuscate_column(text_or_empty(), char_model_bc).alias("text"),
            )
        )
        stem_llrs = _select_predictive_stems(examples, workspace)
        stems = tuple(stem_llrs)
        features = examples.select(
            "toxic", _stem_counts(F.col("text"), stems).alias("counts")
        )
        training_data = (
            features.groupBy("toxic", "counts")
            .count()
            .orderBy("toxic", "counts")
            .toArrow()
        )
    confidence = np.array(
        [llr / (llr + _HALF_CONFIDENCE_LLR) for llr in stem_llrs.values()]
    )
    weights, intercept = _fit_logistic_regression(training_data, confidence)
    return ToxicityModel(char_model, stems, tuple(weights.tolist()), intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the deobfuscated ``toxic_words`` that contributed to it.

    The score depends only on the text, which is never truncated. Null and empty texts score the
    same as any text without a toxic stem. Rows are scored independently, so ids may be null or
    duplicated. Empty input gives empty output, and output columns overwrite input columns of the
    same name. No shuffle is required.
    """
    char_model_bc = docs.sparkSession.sparkContext.broadcast(model.characters)
    weights = {
        stem: weight for stem, weight in zip(model.stems, model.weights) if weight > 0
    }
    intercept = model.intercept

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscate = make_deobfuscator(char_model_bc.value)
        find_stems = _make_stem_finder(list(weights))
        result_type = pa.struct(
            [("score", pa.float64()), ("words", pa.list_(pa.string()))]
        )

        def score_text(text: str) -> tuple[float, list[str]]:
            matches = list(find_stems(deobfuscate(text)))
            counts = Counter(stem for stem, _ in matches)
            margin = intercept + sum(
                weights[stem] * math.log1p(n) for stem, n in counts.items()
            )
            return round(float(_sigmoid(margin)), 6), sorted(
                {word for _, word in matches}
            )

        for texts in batches:
            yield pa.array([score_text(value.as_py()) for value in texts], result_type)

    score_udf = F.arrow_udf(score_batches, "score double, words array<string>")
    scored = pack_rows(
        docs, score_udf(F.make_valid_utf8(text_or_empty())).alias("verdict")
    )
    return unpack_rows(
        scored, score=F.col("verdict.score"), toxic_words=F.col("verdict.words")
    )


def restore_texts(docs: DataFrame, char_model: np.ndarray) -> DataFrame:
    """Add ``restored_text``: the lower-cased, deobfuscated text, or an empty string for null."""
    char_model_bc = docs.sparkSession.sparkContext.broadcast(char_model)
    return docs.withColumn(
        "restored_text", _deobfuscate_column(text_or_empty(), char_model_bc)
    )


def _deobfuscate_column(text: Column, char_model_bc: Broadcast) -> Column:
    def deobfuscate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscate = make_deobfuscator(char_model_bc.value)
        for texts in batches:
            yield pa.array([deobfuscate(value.as_py()) for value in texts], pa.string())

    return F.arrow_udf(deobfuscate_batches, "string")(F.make_valid_utf8(text))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, workspace: Workspace
) -> DataFrame:
    """Sample ``toxic`` and ``text`` from at most ``max_examples`` labelled documents.

    Most near-duplicates are removed, since every word of a heavily duplicated toxic text would
    otherwise look toxic. Texts that match on two MinHashes of their word trigrams are likely
    duplicates, so only one of them is kept.
    """
    sampled_labels = workspace.stage(
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def min_hash(seed: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1)))
        hashes = F.transform(
            starts, lambda pos: F.xxhash64(F.lit(seed), F.slice("words", pos, 3))
        )
        return F.array_min(hashes)

    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_within_limit(sampled_labels, max_examples), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("words", F.split(text_or_empty(), " "))
        .groupBy("toxic", min_hash(1), min_hash(2))
        .agg(F.min("text").alias("text"))
    )


def _select_predictive_stems(
    examples: DataFrame, workspace: Workspace
) -> dict[str, float]:
    """Return stems significantly overrepresented in toxic examples, mapped to their LLRs."""
    distinct_words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0))
    totals = [F.sum(name).alias(name) for name in ("toxic", "all")]
    word_counts = workspace.stage(
        examples.select("toxic", F.explode(distinct_words).alias("word"))
        .groupBy(F.concat("word", F.lit(" ")).alias("word"))
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("all"))
    )
    toxic_total, total = word_counts.agg(*totals).first()
    if not toxic_total or toxic_total == total:
        return {}

    def llr_term(observed: Column, base_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (F.col("all") * base_rate))
        ).otherwise(0)

    toxic_count = F.col("toxic")
    toxic_rate = toxic_total / total
    llr = llr_term(toxic_count, toxic_rate) + llr_term(
        F.col("all") - toxic_count, 1 - toxic_rate
    )
    stems = F.array_distinct(
        F.array(*[F.substring("word", 1, length) for length in STEM_CHARS])
    )
    return dict(
        word_counts.withColumn("stem", F.explode(stems))
        .groupBy("stem")
        .agg(*totals)
        .filter(
            (toxic_count > F.col("all") * toxic_rate)
            & (llr >= _MIN_LOG_LIKELIHOOD_RATIO)
        )
        .select("stem", llr.alias("evidence"))
        .orderBy(F.desc("evidence"), "stem")
        .limit(MAX_STEMS)
        .collect()
    )


def _make_stem_finder(
    stems: Sequence[str],
) -> Callable[[str], Iterator[tuple[str, str]]]:
    """Return a function that yields ``(stem, word)`` for each stem that starts a word in a text."""
    automaton = ahocorasick.Automaton()
    for stem in stems:
        automaton.add_word(stem.rstrip(), [*automaton.get(stem.rstrip(), []), stem])
    automaton.make_automaton()

    def find_stems(text: str) -> Iterator[tuple[str, str]]:
        text = f" {text} "
        for last, candidates in automaton.iter(text) if stems else ():
            first = last - len(candidates[0].rstrip()) + 1
            if not text[first - 1].isalpha():
                while text[last + 1].isalpha():
                    last += 1
                word = text[first : last + 1]
                yield from (
                    (stem, word) for stem in candidates if f"{word} ".startswith(stem)
                )

    return find_stems


def _stem_counts(text: Column, stems: Sequence[str]) -> Column:
    def count_stems(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find_stems = _make_stem_finder(stems)
        stem_ids = {stem: index for index, stem in enumerate(stems)}
        result_type = pa.list_(pa.struct([("stem", pa.int32()), ("times", pa.int32())]))
        for texts in batches:
            counts = [
                Counter(stem_ids[stem] for stem, _ in find_stems(value.as_py()))
                for value in texts
            ]
            yield pa.array([sorted(counter.items()) for counter in counts], result_type)

    return F.arrow_udf(count_stems, "array<struct<stem: int, times: int>>")(text)


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _fit_logistic_regression(
    examples: pa.Table, confidence: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression by coordinate descent, shrinking low-confidence stems more.

    Weights are non-negative, so padding a text with harmless words never lowers its score.
    """
    entries = examples["counts"].combine_chunks()
    row_indices = pc.list_parent_indices(entries).to_numpy()
    stems, counts = (field.to_numpy() for field in entries.flatten().flatten())
    features = [
        (row_indices[stems == stem], np.log1p(counts[stems == stem]))
        for stem in range(len(confidence))
    ]
    # Add pseudo-examples without stems (one toxic, two non-toxic) to keep the intercept finite.
    labels = np.append(examples["toxic"].to_numpy(), [1.0, 0.0])
    sample_weights = np.append(examples["count"].to_numpy(), [1.0, 2.0])
    intercept_feature = (np.arange(len(labels)), np.ones(len(labels)))

    def newton_step(
        rows: np.ndarray, values: np.ndarray, weight: float, penalty: float
    ) -> float:
        probs = _sigmoid(margins[rows])
        gradient = (
            sample_weights[rows] @ ((probs - labels[rows]) * values) + penalty * weight
        )
        hessian = sample_weights[rows] @ (probs * (1 - probs) * values**2) + penalty
        return min(1.0, max(-1.0, -gradient / hessian))

    weights, intercept, margins = np.zeros(len(confidence)), 0.0, np.zeros(len(labels))
    for _ in range(_FITTING_STEPS):
        max_step = step = newton_step(*intercept_feature, intercept, 0.0)
        intercept += step
        margins += step
        for stem, (rows, values) in enumerate(features):
            step = newton_step(
                rows, values, weights[stem], _RIDGE_PENALTY / confidence[stem] ** 2
            )
            step = max(step, -weights[stem])
            weights[stem] += step
            margins[rows] += step * values
            max_step = max(abs(max_step), abs(step))
        if abs(max_step) < 1e-3:
            break
    return weights.round(6), round(float(intercept), 6)
