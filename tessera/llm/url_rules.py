"""Allow and block rules for urls, decided by a sort-merge range join.

A rule names a host and a path prefix and covers that host and all its subdomains. With
the host's labels reversed (``org.example.blog``), everything a rule covers lies between
two keys, and two rules with the same path are either nested or apart. Sorting the ends of
all rules together with the urls therefore allows one sweep that keeps a stack of the rules
open at each point; the top of the stack is the most specific host that fits.

The stack is kept with window functions: a running sum of opened and closed rules gives the
depth, and the last rule opened at a url's depth is the top of its stack. The sorted keys are
cut into ranges so that many tasks sweep at once; a rule open across a cut is opened again
at the start of the next range.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Ends a label in a key; sorts below every character of a label. Its successor closes a rule.
END, CLOSE, OTHER = "\u0001", "\u0002", "\u0003"
KEYS_SAMPLED_PER_RANGE = 20

RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; empty for null and for text without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _key(path: Column, host: Column, last: str) -> Column:
    labels = F.reverse(F.split(F.translate(host, END + CLOSE, OTHER + OTHER), r"\."))
    return F.concat(path, F.lit(END), F.array_join(labels, END), F.lit(last))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path prefix, verdict) as a table."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """``key``, host, path, rule and verdict of every row of ``pages``.

    The longest fitting rule (host and path together) decides; of two equally long ones that
    with the longer host. A rule given twice with both verdicts blocks. Where no rule fits,
    ``rule`` is null and ``verdict`` is ``default``; that includes null and malformed urls.
    Repeated rows are judged each. Rules need a host, and neither part may hold control
    characters.
    """
    spark = pages.sparkSession
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    bad = rules.where("coalesce(host, '') = '' or path is null").limit(1).count()
    if bad:
        raise ValueError("every rule needs a host and a path")
    # one probe for each length that rule paths have, at most the longest path
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    longest = lengths[-1] if lengths else 0
    judged = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("__head", F.substring("path", 1, longest))
    heads = judged.select("host", "__head").distinct()
    starts = F.array(*[F.when(F.length("__head") >= n, F.substring("__head", 1, n)) for n in lengths] or [F.lit(None)])
    probes = heads.select("host", "__head", F.explode(F.array_compact(starts)).alias("__start"))
    probes = probes.where(~F.col("__start").rlike(f"[{END}{CLOSE}]"))
    probes = stored(probes.select("host", "__head", _key(F.col("__start"), F.col("host"), END).alias("at")), "url-keys")

    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sample = sorted(r[0] for r in probes.select("at").orderBy(F.xxhash64("at"))
                    .limit(KEYS_SAMPLED_PER_RANGE * ranges).collect())
    cuts = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    cut = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<string>")

    def range_of(at: Column) -> Column:
        return F.size(F.filter(cut, lambda c: c <= at))

    opened = rules.select("verdict", F.concat("host", "path").alias("rule"), F.length("host").alias("width"),
                          _key(F.col("path"), F.col("host"), END).alias("open"),
                          _key(F.col("path"), F.col("host"), CLOSE).alias("close"))
    opened = opened.withColumns({"first": range_of(F.col("open")), "last": range_of(F.col("close"))})
    rule = F.struct(F.length("rule").alias("length"), "width", "rule", "verdict")
    none = F.lit(None)
    begin = opened.select("*", F.explode(F.sequence("first", "last")).alias("range")).select(
        "range", F.when(F.col("range") == F.col("first"), F.col("open")).otherwise(
            F.try_element_at(cut, F.greatest(F.col("range"), F.lit(1)))).alias("at"),
        F.lit(1).alias("kind"), "open", F.lit(1).alias("step"), rule.alias("opens"),
        none.cast("string").alias("host"), none.cast("string").alias("__head"))
    end = opened.select(F.col("last").alias("range"), F.col("close").alias("at"), F.lit(0).alias("kind"), "open",
                        F.lit(-1).alias("step"), F.when(F.lit(False), rule).alias("opens"),
                        none.cast("string").alias("host"), none.cast("string").alias("__head"))
    asked = probes.select(range_of(F.col("at")).alias("range"), "at", F.lit(2).alias("kind"), F.lit("").alias("open"),
                          F.lit(0).alias("step"), F.lit(None).cast(begin.schema["opens"].dataType).alias("opens"),
                          "host", "__head")
    order = ["at", "kind", "open"]
    sweep = begin.unionByName(end).unionByName(asked)
    sweep = sweep.withColumn("depth", F.sum("step").over(
        Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    top = F.last("opens", ignorenulls=True).over(
        Window.partitionBy("range", "depth").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    found = (sweep.where("kind > 0").withColumn("top", top).where("kind = 2 and top is not null")
             .groupBy("host", "__head").agg(F.max("top").alias("top")))
    return judged.join(stored(found, "url-verdicts"), ["host", "__head"], "left").select(
        key, "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url judged by :data:`RULES`."""
    return judge_urls(read_table(spark, root, "pages"), rule_table(spark, RULES))
