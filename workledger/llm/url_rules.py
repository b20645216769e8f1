"""Allow or block pages by rules on hosts and paths.

A rule names a host and the beginning of a path, and holds for the host and
all its subdomains. Each distinct address is expanded into the expressions
that a rule could name: the ends of its host, cut at dots, times the
beginnings of its path. Only cuts that some rule uses are made, so an address
gives few expressions however long it is. Expressions meet the rules in an
equi-join on the first bits of their digests; the full digest confirms a
match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.storage import lower_ascii, read_table

#: Host and path of each rule, with its verdict.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
PREFIX_BYTES = 4


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, path).cast("binary"), 256))


def matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` of the distinct ``addresses`` that some rule fits.

    The longest rule wins; a rule that is given with both verdicts blocks.
    """
    rules = rules.where("rule like '%/%'").select(
        "rule", "verdict", lower_ascii(F.substring_index("rule", "/", 1)).alias("rule_host"),
        F.expr("substr(rule, instr(rule, '/'))").alias("rule_path")).withColumn(
        "digest", _digest(F.col("rule_host"), F.col("rule_path")))
    cuts = rules.agg(F.collect_set(_labels(F.col("rule_host"))).alias("labels"),
                     F.collect_set(F.length("rule_path")).alias("lengths")).first()
    labels, lengths = (F.array(*map(F.lit, sorted(x))).cast("array<int>") for x in cuts)
    expressions = (
        addresses.select("host", "path").distinct()
        .withColumn("n", F.explode(F.filter(labels, lambda n: n <= _labels(F.col("host")))))
        .withColumn("ending", F.expr("substring_index(host, '.', -n)"))
        .withColumn("m", F.explode(F.filter(lengths, lambda m: m <= F.length("path"))))
        .withColumn("digest", _digest(F.col("ending"), F.substring("path", F.lit(1), F.col("m"))))
    )
    short = lambda frame: F.substring(frame.digest, 1, PREFIX_BYTES)
    matches = expressions.join(rules, (short(expressions) == short(rules)) & (expressions.digest == rules.digest))
    best = F.max(F.struct(F.length("rule"), F.col("verdict") == "block", "rule", "verdict"))
    return matches.groupBy("host", "path").agg(best.alias("best")).select(
        "host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has the columns ``rule`` (host and path, such as ``org/fr/``) and
    ``verdict``. An address that no rule fits is allowed and has a null rule; so
    is a null url or one without ``://``, whose host and path are empty. Repeated
    pages and null ids stay. Addresses are judged once, however many pages share one.
    """
    pages = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"),
                         path_of(F.col(url)).alias("path"))
    return pages.join(matching_rules(pages, rules), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every stored page's address."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, "rule string, verdict string"))
