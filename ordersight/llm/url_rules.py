"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and a path prefix and fits that host with all its
subdomains; the longest fitting rule decides. With the host's labels reversed
(``org.example/es/``), everything a rule fits on one host is one interval of
sorted keys, and the intervals are either nested or apart. So a sweep over
rules and URLs in key order only needs the stack of rules that are open at the
last rule passed: the longest of them that is a prefix of the URL is the match.

A URL is looked up once for its host and once for each parent domain. Equal
URLs are looked up once. The lookups of a host are spread over `SPREAD` parts,
each of which gets all rules of that host, so that a domain with a third of
all URLs isn't one task's work.

Defined results: a null URL, or one without ``://``, has an empty host and
path, and no rule fits it; the default verdict applies. Repeated pages each
get a row. Repeated rules count once; if they disagree, block wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.llm.tables import read_table

# Host, path prefix, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DEFAULT_VERDICT = "allow"
SPREAD = 64


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with its stack: the rules open there, itself included, from short to long.

    A rule's enclosing rules are found by looking up each prefix of its path.
    """
    own = rules.groupBy(reversed_host(F.col("host")).alias("domain"), "path").agg(
        F.max("verdict").alias("verdict"), F.min("host").alias("host")
    )
    rule = F.struct("path", "verdict", "host")
    prefixes = own.select(
        "domain", F.col("path").alias("key"),
        F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.left(F.col("path"), n))).alias("path"),
    )
    return prefixes.join(own, ["domain", "path"]).groupBy("domain", "key").agg(F.sort_array(F.collect_list(rule)).alias("stack"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """`host, path, rule, verdict` for each distinct host and path of `urls`; rule is null where none fits."""
    urls = urls.select("host", "path").distinct()
    labels = F.reverse(F.split("host", r"\."))
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    lookups = urls.select(
        F.explode(domains).alias("domain"), F.col("path").alias("key"), F.pmod(F.xxhash64("host", "path"), F.lit(SPREAD)).alias("part"),
        F.struct("host", "path").alias("url"),
    )
    opened = rule_stacks(rules).withColumn("part", F.explode(F.expr(f"sequence(0L, {SPREAD - 1}L)")))
    events = lookups.unionByName(opened, allowMissingColumns=True)
    # At the same key the rule comes first, so it is open for a URL that equals it.
    sweep = Window.partitionBy("domain", "part").orderBy("key", F.col("url").isNotNull())
    swept = events.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("url IS NOT NULL")
    fits = F.filter("open", lambda rule: F.startswith(F.col("key"), rule["path"]))
    longest = F.get(fits, F.size(fits) - 1)
    found = F.struct((F.length(longest["host"]) + F.length(longest["path"])).alias("length"), longest.alias("rule"))
    best = swept.groupBy("url").agg(F.max(F.when(longest.isNotNull(), found))["rule"].alias("best"))
    return best.select("url.*", F.concat("best.host", "best.path").alias("rule"), F.col("best.verdict").alias("verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """`page_id, host, path, rule, verdict` for every page; `rules` has `host, path, verdict`."""
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return urls.join(match_rules(urls, rules), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the standing host rules for every page."""
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, RULES)) + " AS rules(host, path, verdict)")
    return judge_urls(read_table(spark, folder, "pages"), rules)
