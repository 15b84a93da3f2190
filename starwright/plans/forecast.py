"""Weekly rentals that each store can expect, from its recent level and the season all stores share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL_WEEKS = 26  # how many weeks before the forecast make up a store's level


def rental_demand_forecast(fact: DataFrame, start: dt.date = dt.date(2024, 10, 1), weeks: int = 13) -> DataFrame:
    """``(sk_store, week_start, rentals_forecast)`` for every store with rentals before ``start``.

    A store's level is its mean over the last ``LEVEL_WEEKS`` weeks, or over all its weeks if it is younger. The season is how
    much busier than the weeks before them the same weeks were a year earlier, in all stores together: a single store's
    weeks are too few to tell season from chance. Without that much history the season changes nothing. Only days before ``start`` are read.
    """
    known = fact.where(F.col("sk_date") < int(start.strftime("%Y%m%d")))
    week = F.floor(F.date_diff(F.to_date(F.col("sk_date").cast("string"), "yyyyMMdd"), F.lit(start)) / 7)  # -1 is the last week

    def rentals(first: int, end: int) -> Column:
        return F.coalesce(F.sum(F.when((week >= first) & (week < end), F.col("count_rentals"))), F.lit(0))

    stores = known.groupBy("sk_store").agg(
        F.min(week).alias("first_week"), rentals(-LEVEL_WEEKS, 0).alias("recent"), rentals(-52, weeks - 52).alias("year_ago"),
        rentals(-52 - LEVEL_WEEKS, -52).alias("before"))
    busier = (F.sum("year_ago") / weeks) / (F.nullif(F.sum("before"), F.lit(0)) / LEVEL_WEEKS)
    season = stores.agg(F.when(F.min("first_week") <= -52 - LEVEL_WEEKS, busier).alias("season"))
    level = F.col("recent") / F.least(F.lit(LEVEL_WEEKS), -F.col("first_week"))
    return (stores.crossJoin(F.broadcast(season))  # one row
            .select("sk_store", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead"),
                    (level * F.coalesce("season", F.lit(1.0))).cast("double").alias("rentals_forecast"))
            .select("sk_store", F.date_add(F.lit(start), F.col("ahead") * 7).alias("week_start"), "rentals_forecast"))
