"""URL filtering by weighted keywords, with explicit allow and block rules taking precedence."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvault.llm.rows import literal_table, pack_rows, unpack_rows, text_or_empty
from tallyvault.operators.skew import broadcast_if_within_limit

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match flags an adult, gambling, counterfeit-drug or piracy site.
STRICT_TERMS = (
    *("camgirl", "camgirls", "hentai", "porn", "porno", "xxx"),
    *("onlinecasino", "sportsbook"),
    *("cialis", "levitra", "viagra"),
    *("keygen", "warez"),
)

# Terms that also have harmless uses, weighted by how strongly they indicate such a site or spam.
SOFT_TERMS = {
    **dict.fromkeys(
        ("casino", "escort", "nsfw", "nude", "payday", "pills", "spam"), 0.8
    ),
    **dict.fromkeys(
        ("adult", "bets", "betting", "gambling", "poker", "sex", "slots"), 0.7
    ),
    **dict.fromkeys(
        ("ads", "bet", "crack", "jackpot", "pharmacy", "replica", "torrent"), 0.6
    ),
    **dict.fromkeys(
        ("bonus", "cams", "cheap", "click", "dating", "loans", "track", "win"), 0.4
    ),
    **dict.fromkeys(("buy", "farm", "free", "girls", "hot", "prize"), 0.3),
}

MIN_SOFT_TERMS = 2
MIN_SOFT_WEIGHT = 1.0

_LETTERS = re.compile(r"[^\W\d_]+")
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_SCHEMA = "struct<rank: int, path: string, name: string, verdict: string>"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"a rule needs a host and the verdict {ALLOW} or {BLOCK}: {self}"
            )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    strict_terms: Sequence[str] = STRICT_TERMS,
    soft_terms: Mapping[str, float] = SOFT_TERMS,
    min_soft_terms: int = MIN_SOFT_TERMS,
    min_soft_weight: float = MIN_SOFT_WEIGHT,
) -> DataFrame:
    """Return all rows with an allow or block ``verdict`` for their ``url`` and the reasons for it.

    The longest matching rule applies, with block taking precedence on ties. If no rule matches, a
    URL is blocked if it contains a strict term, or at least ``min_soft_terms`` distinct soft terms
    with a total weight of at least ``min_soft_weight``. Terms consist of letters and are matched
    against the whole percent-decoded, lower-cased URL. A term must be bounded by non-letters,
    directly or through adjacent terms: "cheappills" matches two terms and "essex" matches none.

    Also adds ``host``, ``path``, the applied ``rule`` (or null), the distinct matched ``terms``,
    ``strict_hits``, ``soft_hits`` and ``soft_weight``. A null URL, or one without "://", has an
    empty host and path and matches no rule. Rows are evaluated independently, without a shuffle, so
    duplicate rows and empty input need no special handling. Output columns overwrite input columns
    of the same name.
    """
    url = F.make_valid_utf8(text_or_empty("url"))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pack_rows(
        pages,
        F.translate(host, _UPPER_CASE, _UPPER_CASE.lower()).alias("host"),
        path.alias("path"),
        _term_hits(url, strict_terms, soft_terms).alias("hits"),
    )

    def sum_field(hits: Column, field: str) -> Column:
        return F.aggregate(hits, F.lit(0.0), lambda acc, hit: acc + hit[field])

    strict_hits = F.filter("hits", lambda hit: hit["weight"].isNull())
    soft_hits = F.filter("hits", lambda hit: hit["weight"].isNotNull())
    soft_weight = F.round(sum_field(soft_hits, "weight"), 9)
    meets_soft_thresholds = (F.size(soft_hits) >= min_soft_terms) & (
        soft_weight >= min_soft_weight
    )
    term_verdict = F.when(
        (F.size(strict_hits) > 0) | meets_soft_thresholds, BLOCK
    ).otherwise(ALLOW)
    return unpack_rows(
        _with_best_matching_rule(parsed, rules),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", term_verdict),
        terms=F.col("hits.term"),
        strict_hits=sum_field(strict_hits, "times").cast("long"),
        soft_hits=sum_field(soft_hits, "times").cast("long"),
        soft_weight=soft_weight,
    )


def _with_best_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the highest-precedence ``rule`` matching each ``host`` and ``path``, or null.

    Rules whose hosts have n labels are joined on the last n labels of the URL's host, so the lookup
    cost per URL does not grow with the size of the blocklist.
    """
    rules_by_depth = defaultdict(lambda: defaultdict(list))
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    )
    for rank, rule in enumerate(sorted_rules):
        host = rule.host.lower()
        rules_by_depth[host.count(".") + 1][host].append(
            {
                "rank": rank,
                "path": rule.path,
                "name": host + rule.path,
                "verdict": rule.verdict,
            }
        )

    best_rule = F.array_min(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    urls = urls.withColumn("rule", F.lit(None).cast(_RULE_SCHEMA))
    for depth, rules_by_host in rules_by_depth.items():
        records = [
            {"domain": host, "rules": host_rules}
            for host, host_rules in rules_by_host.items()
        ]
        lookup = literal_table(
            urls.sparkSession, records, f"domain: string, rules: array<{_RULE_SCHEMA}>"
        )
        urls = (
            urls.withColumn("domain", F.substring_index("host", ".", -depth))
            .join(
                broadcast_if_within_limit(
                    lookup, sum(map(len, rules_by_host.values()))
                ),
                "domain",
                "left",
            )
            .withColumn("rule", F.least("rule", best_rule))
            .drop("domain", "rules")
        )
    return urls


def _term_hits(
    url: Column, strict_terms: Sequence[str], soft_terms: Mapping[str, float]
) -> Column:
    """Return each distinct ``term`` in a URL with its count (``times``) and ``weight``.

    Strict terms have a null weight.
    """
    weights = {
        term.lower(): weight
        for term, weight in {**soft_terms, **dict.fromkeys(strict_terms)}.items()
    }
    if invalid_terms := [term for term in weights if not _LETTERS.fullmatch(term)]:
        raise ValueError(f"terms must consist of letters: {invalid_terms}")

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        hit_type = pa.struct(
            [("term", pa.string()), ("times", pa.int32()), ("weight", pa.float64())]
        )

        def count_terms(url: str) -> list[tuple]:
            text = f"/{unquote(url).lower()}/"
            counts = Counter(
                _filter_by_word_boundaries(
                    text, list(automaton.iter(text)) if weights else []
                )
            )
            return [
                (term, count, weights[term]) for term, count in sorted(counts.items())
            ]

        for urls in batches:
            yield pa.array(map(count_terms, urls.to_pylist()), pa.list_(hit_type))

    return F.arrow_udf(
        match_batches, "array<struct<term: string, times: int, weight: double>>"
    )(url)


def _filter_by_word_boundaries(text: str, matches: list[tuple[int, str]]) -> list[str]:
    """Keep terms bounded by non-letters on both sides, directly or through adjacent terms."""
    spans = [(last + 1 - len(term), last + 1, term) for last, term in matches]
    boundaries, left_bounded = set(), []
    for begin, end, term in spans:
        if begin in boundaries or not text[begin - 1].isalpha():
            boundaries.add(end)
            left_bounded.append((begin, end, term))
    boundaries, terms = set(), []
    for begin, end, term in reversed(left_bounded):
        if end in boundaries or not text[end].isalpha():
            boundaries.add(begin)
            terms.append(term)
    return terms
