"""Judge page captures by the URL list entries that were active when they were fetched.

List entries are dated: a host is added to a list with an action, changed or taken off again. The
entries of a host become validity intervals, each from one entry to the next. A capture is
then joined as of its fetch time: captures and intervals of a domain are put in order of time, and
each capture takes the interval that began last. Its host and every parent domain are looked up,
and the most specific domain with an active entry decides.

Each day of a domain is a group of its own that begins with the interval carried over from the days
before. So a domain with very many captures, such as a listed top-level domain, is split over many
tasks, and no capture is paired with more than one interval.

A capture without a fetch time or a readable host, or without active entry, is allowed. Entries with
NULL host or date are ignored. Of several entries of a host at the same moment, the one with the
greatest action counts. Entries and hosts are compared in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OFF = "off"  # the action that takes a host off the list


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, without user, port and closing dot; NULL if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(domain, action, valid_from, valid_to)`` from ``entries (host, action, listed_at)``; the last is open."""
    domain = F.lower(F.trim("host"))
    dated = (entries.where("host is not null and listed_at is not null").groupBy(domain.alias("domain"), "listed_at")
             .agg(F.max("action").alias("action")))
    following = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return (dated.select("domain", "action", F.col("listed_at").alias("valid_from"), following.alias("valid_to"))
            .where(F.col("action") != OFF))


def as_of(asked: DataFrame, intervals: DataFrame) -> DataFrame:
    """``asked (domain, moment, ...)`` with the ``action`` of the interval that holds the moment; other rows go."""
    day = F.to_date("moment")
    asked = asked.join(intervals.select("domain").distinct(), "domain", "left_semi").withColumn("day", day)
    begins = intervals.select("domain", F.col("valid_from").alias("moment"), F.struct("action", "valid_to").alias("entry")).withColumn("day", day)
    latest = begins.groupBy("domain", "day").agg(F.max_by("entry", "moment").alias("latest"))
    days = asked.select("domain", "day").distinct().join(latest, ["domain", "day"], "full")
    earlier = Window.partitionBy("domain").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("domain", "day", F.last("latest", ignorenulls=True).over(earlier).alias("entry"))
    # Carried intervals have no moment and sort first; at equal moments, intervals come before what is asked.
    line = (asked.withColumn("asks", F.lit(True)).unionByName(begins.withColumn("asks", F.lit(False)), allowMissingColumns=True)
            .unionByName(carried.withColumn("asks", F.lit(False)), allowMissingColumns=True))
    so_far = Window.partitionBy("domain", "day").orderBy("moment", "asks").rowsBetween(Window.unboundedPreceding, 0)
    held = line.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far)).where("asks and entry is not null")
    return (held.where(F.col("entry.valid_to").isNull() | (F.col("moment") < F.col("entry.valid_to")))
            .withColumn("action", F.col("entry.action")).drop("entry", "asks", "day"))


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``(page_id, url, fetched_at, matched, action)`` for every row of ``captures (page_id, url, fetched_at)``.

    ``matched`` is the domain whose entry decides, ``action`` is ``allow`` where there is none.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.struct(
        i.alias("depth"), F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("domain")))
    # Captures of the same host and moment are judged once.
    moments = captures.select(url_host(F.col("url")).alias("host"), "fetched_at").where("host is not null").distinct()
    asked = moments.where("fetched_at is not null").select("host", F.col("fetched_at").alias("moment"), F.explode(domains).alias("d"))
    verdicts = (as_of(asked.select("host", "moment", "d.*"), validity_intervals(entries))
                .groupBy("host", F.col("moment").alias("fetched_at")).agg(F.min(F.struct("depth", "domain", "action")).alias("entry")))
    return (captures.select("page_id", "url", "fetched_at", url_host(F.col("url")).alias("host"))
            .join(verdicts, ["host", "fetched_at"], "left")
            .select("page_id", "url", "fetched_at", F.col("entry.domain").alias("matched"),
                    F.coalesce("entry.action", F.lit("allow")).alias("action")))
