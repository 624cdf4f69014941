"""Allow and block rules for URLs, by host with its subdomains and by path."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voxlake.llm.frames import checkpointed


def url_host(url: Column | str) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for NULL and for URLs without ``://``."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column | str) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def _host_key(labels: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: subdomains follow their domain."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of
    ``pages`` (``page_id``, ``url``; other columns are not read).

    ``rules`` holds ``rule`` (host and path in one, as in ``example.com/en/``) and
    ``verdict``. A rule fits its host and all subdomains if the path starts with
    its own; the longest that fits wins. Without one, ``rule`` is NULL and the
    verdict is ``otherwise``. Of a rule given twice, the smaller verdict holds.

    Every distinct URL is looked up once for each level of its host, under the
    reversed host and then the path. What starts with a rule's key is then an
    interval of keys, and intervals are nested or apart. Rules and lookups are
    sorted into ranges and swept: the last rule before a lookup carries the stack
    of rules around it, and the innermost one that still holds the lookup fits.
    """
    judged = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    labels = F.split("host", r"\.")
    levels = F.transform(F.sequence(F.lit(1), F.size(labels)),
                         lambda n: F.concat(_host_key(F.slice(labels, -n, n)), F.col("path")))
    lookups = judged.where("host <> ''").distinct().select("host", "path", F.explode(levels).alias("key"))

    starts = _with_enclosing(rules)
    events = (starts.select("key", F.lit(0).alias("is_lookup"), "stack", F.lit(None).cast("string").alias("host"),
                            F.lit(None).cast("string").alias("path"))
              .union(lookups.select("key", F.lit(1), F.lit(None).cast(starts.schema["stack"].dataType), "host", "path")))
    # Stored, since the ranges are drawn anew whenever they are computed.
    swept = checkpointed(events.repartitionByRange("key", "host", "path").withColumn("range", F.spark_partition_id()))
    latest = F.last("stack", ignorenulls=True)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (swept.groupBy("range").agg(F.max_by("stack", F.when(F.col("is_lookup") == 0, F.col("key"))).alias("stack"))
               .select("range", latest.over(before).alias("carried")))
    within = Window.partitionBy("range").orderBy("key", "is_lookup")
    found = (swept.withColumn("stack", latest.over(within)).where("is_lookup = 1").join(carried, "range")
             .select("host", "path", F.filter(F.coalesce("stack", "carried"),
                                              lambda r: F.startswith(F.col("key"), r["key"])).alias("fitting"))
             .where(F.size("fitting") > 0)
             .groupBy("host", "path")
             .agg(F.max(F.struct(F.element_at("fitting", -1)["length"], F.element_at("fitting", -1)["rule"],
                                 F.element_at("fitting", -1)["verdict"])).alias("best"))
             .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")))
    return (judged.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")))


def _with_enclosing(rules: DataFrame) -> DataFrame:
    """Each rule's ``key`` and its ``stack``: the rules around it from the outermost
    in, itself last. They are found by the beginnings of its path."""
    host = F.regexp_extract("rule", "^[^/]*", 0)
    keyed = (rules.where("rule IS NOT NULL AND verdict IS NOT NULL").groupBy("rule").agg(F.min("verdict").alias("verdict"))
             .select("rule", "verdict", F.length("rule").alias("length"), F.regexp_extract("rule", "(?s)/.*", 0).alias("of_path"),
                     _host_key(F.split(host, r"\.")).alias("of_host"))
             .withColumn("key", F.concat("of_host", "of_path")))
    beginnings = keyed.select("key", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("of_path")), lambda n: F.concat("of_host", F.substr("of_path", F.lit(1), n)))).alias("outer"))
    around = keyed.select(F.col("key").alias("outer"), F.struct("length", "key", "rule", "verdict").alias("around"))
    return beginnings.join(around, "outer").groupBy("key").agg(F.array_sort(F.collect_list("around")).alias("stack"))
