"""Allow and block lists for URLs.

A rule is a host and a path, written ``example.net/en/``; it fits every URL on that host or a
subdomain whose path starts with the rule's path, and the longest fitting rule decides. Each URL is
expanded into the expressions that could be rules; these meet the rules on the first bytes of their
digest, and the full digest confirms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import read, sized

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Every page with ``host``, ``path``, the ``rule`` that decides (or null) and its ``verdict``.

    ``rules`` has the columns host, path and action. Of fitting rules the one with the longest
    expression wins, then the longer host, then ``block``. Pages without a fitting rule are allowed. A null URL, or
    one without ``://``, has an empty host and path and fits no rule. Repeated pages stay repeated.
    """
    expression = F.concat("host", "path")
    listed = (rules.where("host is not null and path is not null")
              .groupBy("host", "path").agg(F.max("action").alias("action"))
              .select(expression.alias("rule"), F.length("host").alias("host_length"), "action",
                      F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("rule_digest")))
    # Only path lengths that some rule has can match; the longest rule bounds how many there are.
    lengths = sorted(r[0] for r in rules.where("path is not null").select(F.length("path")).distinct().collect())
    judged = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    expanded = (judged.select("host", "path").where("host <> ''").distinct()
                .withColumn("rule_host", F.explode(suffixes)).withColumn("rule_path", F.explode(prefixes))
                .withColumn("digest", F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256)))
    short = lambda digest: F.substring(digest, 1, PREFIX_DIGITS)
    confirmed = (expanded.withColumn("short", short(F.col("digest")))
                 .join(sized(listed.withColumn("short", short(F.col("rule_digest")))), "short")
                 .where(F.col("digest") == F.col("rule_digest")))
    best = confirmed.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule"), "host_length", "action", "rule")).alias("best")).select("host", "path", "best.rule", "best.action")
    return judged.join(best, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("action", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of :data:`RULES` on every page's URL."""
    return judge_urls(read(spark, data_dir, "pages"), spark.createDataFrame(RULES, "host string, path string, action string"))
