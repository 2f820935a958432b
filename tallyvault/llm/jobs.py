"""Job entry points: each takes ``(spark, data_dir)`` and runs a text operator on a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvault.llm.chat import build_transcripts
from tallyvault.llm.decontamination import find_contamination
from tallyvault.llm.license_templates import FAMILY_NAMES
from tallyvault.llm.licenses import scan_licenses
from tallyvault.llm.line_dedup import dedup_lines
from tallyvault.llm.mixing import mix_sources, word_count
from tallyvault.llm.quality import evaluate_quality
from tallyvault.llm.recipe import MIXTURE, URL_RULES, domain_of_source, is_held_out
from tallyvault.llm.simhash import near_duplicate_groups
from tallyvault.llm.substring_dedup import dedup_substrings
from tallyvault.llm.tables import read_text_table
from tallyvault.llm.toxicity import TOXIC_SCORE, score_toxicity, train_toxicity
from tallyvault.llm.url_filter import filter_urls
from tallyvault.sources.folders import stage


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any runs of lines that appear earlier in the corpus."""
    return dedup_lines(read_text_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        "n_lines",
        "n_removed_lines",
        F.size("removed_runs").cast("long").alias("n_runs"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return licence labels per document; base metrics cover only the four licence family names."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    families = [template.name for template in FAMILY_NAMES]
    return (
        scan_licenses(read_text_table(spark, data_dir, "documents"))
        .withColumn(
            "base", F.filter("licenses", lambda match: match["template"].isin(families))
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("licenses").alias("labels"),
            F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    base_failed = F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"]))
    return evaluate_quality(
        read_text_table(spark, data_dir, "documents"), host="source"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_blocked",
    )


QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           len(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           len([w FOR w IN words IF regexp_full_match(w, '[^a-z]*[A-Z][^a-z]*')]) AS n_capitals,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           concat_ws(',',
               CASE WHEN n_words < 50 THEN 'too_short' END,
               CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repetitive' END,
               CASE WHEN 100 * n_symbols > 25 * n_words THEN 'symbols' END,
               CASE WHEN 100 * n_dup_lines > 60 * len(lines) THEN 'duplicate_lines' END,
               CASE WHEN 100 * n_capitals > 60 * n_words THEN 'capitals' END,
               CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 15 * n_words THEN 'word_length' END
           ) AS failed_rules
    FROM split LEFT JOIN covered USING (doc_id)),
hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed_rules <> '') AS failures
    FROM measured WHERE host IS NOT NULL GROUP BY host),
moments AS (
    SELECT *, avg(failures / n) OVER () AS mean, avg(1 / n) OVER () AS noise,
           var_samp(failures / n) OVER () / nullif(mean * (1 - mean), 0) - noise AS excess,
           greatest(least(if(excess > 0, (1 - noise) / excess - 1, NULL), 1000), 5) AS strength
    FROM hosts),
rates AS (SELECT host, round((failures + mean * strength) / (n + strength), 9) AS rate FROM moments)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       failed_rules = '' AND coalesce(rate <= 0.5, true) AS kept, failed_rules, host,
       rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_blocked
FROM measured LEFT JOIN rates USING (host)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    docs = read_text_table(spark, data_dir, "documents")
    train_labels = read_text_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_toxicity(docs, train_toxicity(docs, train_labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.array_join("toxic_words", ",").alias("toxic_words"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    return filter_urls(read_text_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_join("terms", ",").alias("terms"),
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a hash of what remains."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return dedup_substrings(read_text_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to match the mixture weights, one row per selected document and epoch."""
    docs = read_text_table(spark, data_dir, "documents").withColumn(
        "domain", domain_of_source()
    )
    doc_sizes = docs.select(
        "doc_id", "domain", "lang", "source", word_count().alias("n_tokens")
    )
    return mix_sources(stage(doc_sizes), MIXTURE, tokens=F.col("n_tokens"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chat transcript for each conversation, in reply order with quoted text removed."""
    return summarise_transcripts(read_text_table(spark, data_dir, "conversations"))


def summarise_transcripts(messages: DataFrame) -> DataFrame:
    """Build transcripts from messages, with their turn order and number of linked messages."""
    linked_messages = F.filter(
        "messages", lambda message: message["quote_level"].isNotNull()
    )
    return build_transcripts(messages).select(
        "conv_id",
        "part",
        F.size("messages").cast("long").alias("n_messages"),
        F.size(linked_messages).cast("long").alias("n_linked"),
        F.array_join(F.col("messages.turn").cast("array<string>"), ",", "").alias(
            "turns"
        ),
        "text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(
        read_text_table(spark, data_dir, "documents")
    ).withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    docs, items = (
        read_text_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


JOBS = {
    job.__name__: job
    for job in (
        deduplicated_lines,
        license_findings,
        quality_verdicts,
        toxicity_scores,
        url_verdicts,
        deduplicated_substrings,
        source_mixture,
        chat_transcripts,
        near_duplicates,
        benchmark_leaks,
    )
}
