"""Allow and block rules for URLs, applied by a sorted sweep over canonical keys.

A rule names a host and a path.  It fits its host and all subdomains, for paths
that start with its own.  With the labels of the host reversed, host and path
form one key (``com.example.`` + NUL + ``/en/``), and every rule becomes an
interval of keys: all keys that start with the rule's.  Each distinct URL is
looked up once per parent domain of its host.

Rules and lookups are sorted together.  At every rule the sweep knows the stack of
rules that enclose it; a lookup takes the stack of the last rule before it and
keeps the deepest rule that is a prefix of its key.  The sweep runs in independent
slices of the lookups, each with a copy of the rules; their number grows with the
input and shrinks for long rule lists, so copies never outweigh the lookups.

The rule with the longest text wins, at equal length the one with the longer
host.  URLs no rule fits get the default verdict.  The host lies between the
first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case;
the path follows up to ``?``, ``#`` or the end.  For null and for text without
``://`` both are empty.  Repeated rows are judged alike, and equal rules count
once (block wins over allow).  Other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOOKUPS_PER_SLICE = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """``labels`` in reversed order, then the path."""
    return F.concat(F.array_join(labels, "."), F.lit(".\x00"), path)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with the stack of rules whose intervals hold it, outermost first, itself last."""
    keyed = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .where("host is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("key", _key(F.reverse(F.split("host", r"\.")), F.col("path"))))
    entry = F.struct(F.length("key").alias("depth"), F.col("key").alias("rule_key"),
                     F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict")
    outer = keyed.select("host", F.col("path").alias("prefix"), entry.alias("entry"))
    prefixes = keyed.select("key", "host", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))).alias("prefix"))
    return prefixes.join(outer, ["host", "prefix"]).groupBy("key").agg(F.array_sort(F.collect_list("entry")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` (null when none fits) and ``verdict``.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``).
    """
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
    stacks = rule_stacks(rules)
    n_pages, copies = pages.count(), 4 * rules.count() + 1
    parallel = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = max(1, min(parallel, n_pages // copies), n_pages // max(LOOKUPS_PER_SLICE, copies))

    labels = F.reverse(F.split("host", r"\."))
    distinct = parts.groupBy("host", "path").agg(F.count("*").alias("pages"))
    lookups = distinct.select("host", "path", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, F.lit(1), n), F.col("path")))).alias("key"))
    lookups = lookups.select(F.pmod(F.xxhash64("host", "path"), F.lit(slices)).alias("slice"), "key", "host", "path",
                             F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
    starts = stacks.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"), "key",
                           F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "stack")
    sweep = (Window.partitionBy("slice").orderBy("key", F.col("stack").isNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = starts.unionByName(lookups).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    fitting = F.filter("stack", lambda r: F.col("key").startswith(r["rule_key"]))
    best = (swept.where("host is not null").select("host", "path", F.try_element_at(fitting, F.lit(-1)).alias("fit"))
            .where("fit is not null").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("fit.rule").alias("size"), "fit.host_length", "fit.rule", "fit.verdict")).alias("fit")))
    return parts.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))
