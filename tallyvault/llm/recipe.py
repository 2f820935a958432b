"""Corpus configuration shared by the jobs and the pipeline."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyvault.llm.mixing import Level
from tallyvault.llm.url_filter import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Sources by domain. Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "news": ("src8", "src9", "src10", "src11"),
    "books": ("src12", "src13", "src14", "src15"),
    "science": ("src16", "src17", "src18", "src19"),
}

# Sources are weighted equally within each domain and language.
MIXTURE = (
    Level("domain", {"web": 0.40, "news": 0.15, "books": 0.25, "science": 0.20}),
    Level("lang", {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}, default=0.02),
    Level("source"),
)


def domain_of_source() -> Column:
    """Map a row's ``source`` to its domain."""
    cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return F.coalesce(*cases, F.lit("web"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set for evaluation. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
