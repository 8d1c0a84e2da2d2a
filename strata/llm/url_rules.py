"""URL allow and block rules matched by a sorted sweep over reversed hosts.

A host written backwards, ``blog.example.com`` as ``com.example.blog.``, turns "this host
and all its subdomains" into one interval of sorted keys, and intervals of different
hosts are either nested or apart. Sweeping hosts and interval ends in key order, the
rules of all intervals still open form a stack, and each host takes the stack it meets.
The rule with the longest text whose path also fits then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.stored import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def host_key(host: Column) -> Column:
    """The host's labels backwards, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def interval_ends(rules: DataFrame) -> DataFrame:
    """(key, stack): from each key on, the rules of all host intervals open there.

    A rule host's interval runs from its key to the same key with ``/``, the character
    after the dot, in the last place. There the stack of the enclosing interval returns.
    """
    rule = F.struct(F.length(F.concat("host", "path")).alias("size"), "host", "path", "action")
    nodes = rules.groupBy(host_key(F.col("host")).alias("key")).agg(F.collect_set(rule).alias("own"))
    labels = F.filter(F.split("key", r"\."), lambda x: x != "")
    outer_keys = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")),
    )
    chain = (
        nodes.select("key", F.explode(outer_keys).alias("outer"))
        .join(nodes.select(F.col("key").alias("outer"), "own"), "outer")
        .groupBy("key")
        .agg(
            F.flatten(F.collect_list("own")).alias("open"),
            F.flatten(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("own")))).alias("outer"),
        )
    )
    closed = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    ends = F.array(
        F.struct(F.col("key"), F.col("open").alias("stack")), F.struct(closed.alias("key"), F.col("outer").alias("stack"))
    )
    return chain.select(F.inline(ends))


def sweep(points: DataFrame, ends: DataFrame) -> DataFrame:
    """Each distinct ``key`` of ``points`` with the ``stack`` of the last end at or before it.

    Keys and ends are sorted over all tasks by range. Every range is swept on its own and
    starts with the stack that the ranges before it leave open: one row for each range.
    """
    stack_type = ends.schema["stack"].dataType
    both = ends.select("key", "stack", F.lit(False).alias("point")).unionByName(
        points.select("key", F.lit(None).cast(stack_type).alias("stack"), F.lit(True).alias("point"))
    )
    # Stored once, so that both passes see the same ranges also after a lost executor.
    dealt = stored(both.repartitionByRange("key").withColumn("range", F.spark_partition_id()))
    left_open = dealt.groupBy("range").agg(F.max_by("stack", F.when(~F.col("point"), F.col("key"))).alias("last"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = left_open.select("range", F.last("last", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("range").orderBy("key", "point").rowsBetween(Window.unboundedPreceding, 0)
    return (
        dealt.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far))
        .where("point")
        .join(carried, "range")
        .select("key", F.coalesce("stack", "carried").alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``action``. A rule fits its host and every
    subdomain if the url's path starts with the rule's. Of the rules that fit, the one
    with the longest host and path together decides, then the later one by host and
    path. Without one, ``rule`` is null and the verdict ``otherwise``; that includes null
    urls and those without ``://``. Rules with a null host or path are ignored. Columns of
    ``pages`` that have one of the four names are replaced; repeated rows are all judged.

    Only distinct hosts are sorted, so a host with a third of all pages is one row there.
    """
    rules = rules.dropna(subset=["host", "path"]).withColumn("host", F.translate("host", UPPER, LOWER))
    parts = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    hosts = parts.where("host != ''").select("host").distinct().withColumn("key", host_key(F.col("host")))
    stacks = sweep(hosts.select("key").distinct(), interval_ends(rules))
    by_host = hosts.join(stacks, "key").select("host", F.col("stack").alias("__open"))
    best = F.array_max(F.filter("__open", lambda r: F.startswith(F.col("path"), r["path"])))
    return (
        parts.drop("rule", "verdict")
        .join(by_host, "host", "left")
        .withColumn("__open", best)
        .withColumns(
            {
                "rule": F.concat("__open.host", "__open.path"),
                "verdict": F.coalesce("__open.action", F.lit(otherwise)),
            }
        )
        .drop("__open")
    )
