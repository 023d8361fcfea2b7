"""Judging URLs by a list of host and path rules.

A URL is expanded into the expressions a rule could be written as: every host
suffix with every path prefix. An expression meets the rules through the first
bytes of its SHA-256, an equi-join on a short key; the full digest then confirms
the match and the most specific rule decides. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.sources.tables import read_table

#: Rules of the page crawl: host and path prefix, with the verdict for a match.
PAGE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

#: Hex digits of the digest used as join key (32 bits).
PREFIX_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for a null or relative URL."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The text after the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    entries = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(v).alias("rule_verdict")) for r, v in rules.items()))
    digest = F.sha2("rule", 256)
    return (spark.range(1).select(F.inline(entries))
            .select(digest.substr(1, PREFIX_DIGITS).alias("prefix"), digest.alias("rule_digest"), "rule",
                    "rule_verdict"))


def _expressions(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The host suffixes and path prefixes of a URL that have the size of some
    rule's. Sizes that no rule has cannot match, so a URL with very many labels
    or a very long path yields no more expressions than any other."""
    sizes = sorted({(r.split("/", 1)[0].count(".") + 1, len(r) - r.index("/")) for r in rules})
    labels = F.size(F.split(host, r"\."))
    found = [F.when((labels >= n) & (F.length(path) >= m),
                    F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, m))) for n, m in sizes]
    return F.array_compact(F.array(*found))


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = PAGE_RULES, url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    A rule ``host/path`` fits its host and all subdomains where the URL's path
    starts with the rule's. The longest fitting rule wins; of two equally long
    ones, that with the longer host. Without a fitting rule ``rule`` is null and
    the verdict is ``default``. Null, empty and relative URLs have an empty host
    and path, which no rule fits. Input columns named like a result are replaced;
    repeated rows stay.

    Verdicts are found once per distinct host and path, so a URL that fills much
    of the table is judged once and its rows meet the verdict in a join that
    Spark can split.
    """
    if bad := [r for r in rules if "/" not in r[1:]]:
        raise ValueError(f"a rule needs a host followed by a path: {bad}")
    parsed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not rules:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    host_length = F.instr("rule", "/")
    best = (parsed.select("host", "path").distinct()
            .select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), rules)).alias("expression"))
            .select("host", "path", F.sha2("expression", 256).alias("digest"))
            .withColumn("prefix", F.col("digest").substr(1, PREFIX_DIGITS))
            .join(_rule_table(pages.sparkSession, rules), "prefix")
            .where(F.col("digest") == F.col("rule_digest"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule"), host_length, "rule", "rule_verdict")).alias("best")))
    kept = [c for c in parsed.columns if c not in ("rule", "verdict")]
    return (parsed.select(*kept).join(best, ["host", "path"], "left")
            .select(*kept, F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every crawled page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")


#: What ``page_verdicts`` returns, as DuckDB SQL over ``pages``.
PAGE_VERDICTS_SQL = """
WITH parsed AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
rules(host_rule, path_rule, rule_verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
         ('org', '/fr/', 'allow')),
judged AS (
  SELECT page_id, host, path, host_rule || path_rule AS rule, rule_verdict,
         row_number() OVER (PARTITION BY page_id ORDER BY length(host_rule || path_rule) DESC NULLS LAST) AS n
  FROM parsed LEFT JOIN rules
    ON (host = host_rule OR ends_with(host, '.' || host_rule)) AND starts_with(path, path_rule))
SELECT page_id, host, path, rule, coalesce(rule_verdict, 'allow') AS verdict FROM judged WHERE n = 1
"""
