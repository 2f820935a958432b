"""Detect licences with a positional index of rare words, using only built-in Spark functions.

Each template is indexed by its *anchors*: its words with the highest IDF in the corpus. Document
words are joined to the index, and each posting votes for the start position of its template.
Postings with the same start are intersected, and the template's key phrases must match exactly at
that position. Common words are not indexed, so only a few rows per match are shuffled.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.llm.findings import join_findings
from tallyvault.llm.license_templates import TEMPLATES, Template
from tallyvault.llm.rows import (
    doc_key,
    literal_table,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyvault.operators.skew import broadcast_if_within_limit
from tallyvault.sources.folders import stage

# All non-alphanumeric ASCII characters, listed individually. Java's regex engine checks listed
# characters with one table lookup but tests ranges sequentially, which is much slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

WORD_PATTERN = f"[^{_SEPARATORS}]+"

MAX_ANCHORS = 12
MIN_COVERAGE = 0.7

_POSTING_SCHEMA = (
    "word: string, template: string, label: string, relevance: double, n_phrases: int, "
    "offset: int, share: double, phrase: array<string>, phrase_offset: int"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return all rows with ``n_words`` and ``licenses``, an array of template matches in text order.

    Case and punctuation are ignored. Each match has a zero-based ``start`` word offset, ``template``,
    ``label`` and ``score``. A match requires all key phrases and at least ``min_coverage`` of the
    anchors' IDF weight at the expected offsets. The score is coverage times template relevance.

    Null and empty texts have 0 words and no matches, and empty input produces empty output. See
    ``tallyvault.llm.rows`` for other edge cases.
    """
    tokenized = docs.select(doc_key(), _tokenize(text_or_empty()).alias("words"))
    idf = _compute_idf(
        tokenized,
        {word for template in templates for word in _parse_template(template)[0]},
    )
    postings = [
        posting for template in templates for posting in _build_postings(template, idf)
    ]
    index = broadcast_if_within_limit(
        literal_table(docs.sparkSession, postings, _POSTING_SCHEMA), len(postings)
    )

    start = F.col("pos") - F.col("offset")
    phrase_start = start + F.col("phrase_offset")
    actual_phrase = F.when(
        phrase_start >= 0, F.slice("words", phrase_start + 1, F.size("phrase"))
    )
    vote = F.struct(
        "offset", "share", F.col("phrase").isNotNull().alias("proves_phrase")
    )
    coverage = F.aggregate("votes", F.lit(0.0), lambda acc, vote: acc + vote["share"])
    matches = stage(
        tokenized.select(
            "doc", "words", F.posexplode_outer("words").alias("pos", "word")
        )
        .join(index, "word")
        # Check phrases before aggregating so the document's words are not shuffled with each vote.
        .filter(F.col("phrase").isNull() | (actual_phrase == F.col("phrase")))
        .groupBy(
            "doc", start.alias("start"), "template", "label", "relevance", "n_phrases"
        )
        .agg(F.sort_array(F.collect_set(vote)).alias("votes"))
        .withColumn("coverage", F.round(coverage, 6))
        .filter(F.col("coverage") >= min_coverage)
        .filter(
            F.size(F.filter("votes", lambda vote: vote["proves_phrase"]))
            == F.col("n_phrases")
        )
        .select(
            "doc",
            F.struct(
                F.greatest("start", F.lit(0)).cast("long").alias("start"),
                "template",
                "label",
                F.round(F.col("coverage") * F.col("relevance"), 6).alias("score"),
            ).alias("match"),
        )
    )
    matches_per_doc = matches.groupBy("doc").agg(
        F.sort_array(F.collect_list("match")).alias("licenses")
    )
    n_words = F.size(_tokenize(text_or_empty())).cast("long").alias("n_words")
    joined = join_findings(
        pack_rows(docs, doc_key(), n_words), matches_per_doc, matches.count(), "left"
    )
    return unpack_rows(
        joined, n_words=F.col("n_words"), licenses=F.coalesce("licenses", F.array())
    )


def _tokenize(text: Column) -> Column:
    # The Kelvin sign is the only non-ASCII character that lower-cases to an ASCII letter.
    lowercased = F.lower(
        F.replace(text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}"))
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _compute_idf(tokenized: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute each vocabulary word's corpus IDF, collecting one row per word to the driver."""
    doc_count_sentinel = ""
    vocabulary_array = F.split(F.lit(" ".join(sorted(vocabulary))), " ")
    doc_terms = F.array_append(
        F.array_intersect("words", vocabulary_array), doc_count_sentinel
    )
    doc_freqs = dict(
        tokenized.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = doc_freqs.get(doc_count_sentinel, 0)
    return {
        word: math.log1p((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _parse_template(template: Template) -> tuple[list[str], list[range]]:
    """Return a template's words and the offset range of each key phrase."""
    words, phrases = [], []
    for i, part in enumerate(re.split("[{}]", template.text.lower())):
        part_words = re.findall(WORD_PATTERN, part)
        if i % 2 and part_words:
            phrases.append(range(len(words), len(words) + len(part_words)))
        words += part_words
    if not phrases:
        raise ValueError(f"the template {template.name!r} has no key phrase in braces")
    return words, phrases


def _build_postings(template: Template, idf: Mapping[str, float]) -> Iterator[dict]:
    """Yield postings for the rarer half of a template's words and each key phrase's rarest word."""
    words, phrases = _parse_template(template)

    def get_idf(offset: int) -> float:
        return idf[words[offset]]

    ranked_offsets = sorted(range(len(words)), key=get_idf, reverse=True)
    phrases_by_anchor = {max(phrase, key=get_idf): phrase for phrase in phrases}
    anchors = {
        *ranked_offsets[: min(MAX_ANCHORS, (len(words) + 1) // 2)],
        *phrases_by_anchor,
    }
    for offset in sorted(anchors):
        phrase = phrases_by_anchor.get(offset)
        yield {
            "word": words[offset],
            "template": template.name,
            "label": template.label,
            "relevance": template.relevance,
            "n_phrases": len(phrases),
            "offset": offset,
            "share": get_idf(offset) / sum(map(get_idf, anchors)),
            "phrase": phrase and words[phrase.start : phrase.stop],
            "phrase_offset": phrase and phrase.start,
        }
