"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Stages preserve all input columns, including
extra columns of any name. Empty input produces empty output. Rows with a null or duplicate id are
treated as ordinary documents; see ``tallyvault.llm.rows``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvault.llm.decontamination import find_contamination
from tallyvault.llm.line_dedup import dedup_lines
from tallyvault.llm.mixing import mix_sources
from tallyvault.llm.recipe import MIXTURE, domain_of_source, is_held_out
from tallyvault.llm.simhash import drop_near_duplicates
from tallyvault.llm.tables import read_text_table
from tallyvault.llm.toxicity import TOXIC_SCORE, score_toxicity, train_toxicity
from tallyvault.sources.folders import Scratch, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic. Null and empty texts score as non-toxic."""
    labels = read_text_table(spark, sf_dir, "labels").filter(~is_held_out())
    scored = score_toxicity(_pack_documents(docs), train_toxicity(docs, labels))
    return _filter_documents(scored, F.col("score") < TOXIC_SCORE, F.col("document"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed when the text changes. Null or empty input texts are kept unchanged.
    """
    is_unchanged = F.col("n_removed_lines") == 0
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", length)
    return _filter_documents(
        dedup_lines(_pack_documents(docs)),
        is_unchanged | F.col("text").rlike(r"\S"),
        F.when(is_unchanged, F.col("document")).otherwise(updated_doc),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    checked = find_contamination(
        _pack_documents(docs), read_text_table(spark, sf_dir, "benchmark")
    )
    return _filter_documents(checked, F.size("leaks") == 0, F.col("document"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents to match the mixture weights, setting ``domain`` and ``epoch``.

    A null language or source forms its own branch. Texts without words use no budget.
    """
    return mix_sources(docs.withColumn("domain", domain_of_source()), MIXTURE)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_text_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage_fn) = STAGES
    with Scratch(spark) as scratch:
        for _, stage_fn in intermediate_stages:
            docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the full row in ``document`` to avoid column collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def _filter_documents(df: DataFrame, condition: Column, document: Column) -> DataFrame:
    # With filter(), predicate pushdown would evaluate the operator's result a second time.
    return df.select(F.inline(F.when(condition, F.array(document))))
