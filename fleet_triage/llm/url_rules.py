"""Allow or block URLs by explicit rules, and by rules mined from pages whose documents are labelled.

Where no explicit rule fits, association rules decide: frequent combinations of
URL tokens (domains, path parts, query keys) that nearly always come with a bad
document. Spark's FP-growth mines them; they are then looked up through an
inverted index from token to rules.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JUDGED_URLS = 50_000
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
BLOCKED = "verdict:block"

Rule = tuple[str, str]
"""A verdict (``allow`` or ``block``) and where it holds, as ``example.com/en/``."""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1, F.length(rest) + 1), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def explicit_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest of a short list of rules that fits, as struct (rule, verdict), or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: the host's last two and three names, text parts of the path, and query keys."""
    parts = F.transform(F.filter(F.split(F.lower(path), r"[/.]"), lambda p: p.rlike(r"^[^0-9]{1,40}$")),
                        lambda p: F.concat(F.lit("path:"), p))
    keys = F.transform(F.regexp_extract_all(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(r"(?:^|&)([^=&]{1,40})"), 1),
                       lambda k: F.concat(F.lit("query:"), k))
    domains = F.array(*[F.concat(F.lit("domain:"), F.substring_index(host, ".", -n)) for n in (1, 2, 3)])
    return F.array_distinct(F.concat(domains, F.slice(parts, 1, 6), F.slice(F.coalesce(keys, F.array()), 1, 6)))


def mine(judged: DataFrame) -> list[frozenset[str]]:
    """Token combinations that mean "block", from (tokens, verdict).

    At most about ``JUDGED_URLS`` rows are mined, chosen by a hash of their
    tokens' row. Rules need ``MIN_SUPPORT`` among them and ``MIN_CONFIDENCE``;
    one that contains a shorter rule adds nothing and is dropped.
    """
    n = judged.count()
    if not n:
        return []
    part = min(1.0, JUDGED_URLS / n)
    sample = judged.where(F.pmod(F.xxhash64("page_id", "tokens"), F.lit(1 << 20)) < int(part * (1 << 20)))
    items = sample.select(F.when(F.col("verdict") == "block", F.array_append("tokens", BLOCKED))
                          .otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(items)
    rows = model.associationRules.where(F.col("consequent")[0] == BLOCKED).select("antecedent").collect()
    found: list[frozenset[str]] = []
    for rule in sorted((frozenset(r[0]) for r in rows), key=lambda r: (len(r), sorted(r))):
        if not any(shorter <= rule for shorter in found):
            found.append(rule)
    return found


def matches(tokens: Column, rules: Sequence[frozenset[str]]) -> Column:
    """Whether any rule's tokens are all present; each rule is indexed under its least shared token."""
    uses = Counter(t for rule in rules for t in rule)
    index: dict[str, list[frozenset[str]]] = defaultdict(list)
    for rule in rules:
        index[min(rule, key=lambda t: (uses[t], t))].append(rule)

    @F.arrow_udf(T.BooleanType())
    def look_up(rows: pa.Array) -> pa.Array:
        return pa.array([any(rule <= set(row) for t in row for rule in index.get(t, ())) for row in rows.to_pylist()],
                        pa.bool_())

    return look_up(tokens)


def document_number(path: Column) -> Column:
    """The ``doc_id`` that a path's last part starts with, as in ``/en/4033.html``, or null."""
    return F.regexp_extract(path, r"/([0-9]+)(?:\.[^/]*)?/?$", 1).try_cast("long")


def judge(pages: DataFrame, rules: Sequence[Rule], labels: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of (page_id, url).

    Mined rules decide where no explicit one fits; without any, the verdict is
    ``allow``. They learn from the pages whose document is in ``labels``
    (doc_id, quality), where quality 0 means bad; other pages teach nothing.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    told = split.select("page_id", "host", "path", explicit_rule(F.col("host"), F.col("path"), rules).alias("told"),
                        url_tokens(F.coalesce("url", F.lit("")), F.col("host"), F.col("path")).alias("tokens"))
    mined: list[frozenset[str]] = []
    if labels is not None:
        known = labels.where("quality IS NOT NULL").select(
            F.col("doc_id").alias("document"), F.when(F.col("quality") == 0, "block").otherwise("allow").alias("verdict"))
        mined = mine(told.withColumn("document", document_number(F.col("path"))).join(known, "document").select(
            "page_id", "tokens", "verdict"))
    by_method = F.when(matches(F.col("tokens"), mined), "block").otherwise("allow")
    return told.select("page_id", "host", "path", "told.rule",
                       F.coalesce(F.col("told.verdict"), by_method).alias("verdict"))
