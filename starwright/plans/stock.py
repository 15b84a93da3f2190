"""Which copies to buy, and what to recommend: reports on films across copies and customers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions import wall_clock_micros
from starwright.operators import latest_version
from starwright.operators.sweep import crossings
from starwright.plans.rentals import CURRENT_RENTAL_SQL
from starwright.sources.locations import written

BASKET = 4096  # films of a customer that are paired at once
COUNTED = 1 << 22  # films in the baskets that a task counts at once, about


def film_stockouts(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per store and film: copies, how often all of them were out at once, and for how many hours.

    A copy is out from ``rental_date`` up to ``return_date``, or up to the latest ``last_update`` of all rentals
    while it is not returned. Rentals of one copy that overlap keep it out once, and periods that end no later than
    they begin do not count. Two sweeps over time find first when each copy is out, then when all copies are.
    """
    copies = inventory.select("store_id", "film_id", "inventory_id").distinct()
    latest = rental.agg(F.max("last_update").alias("latest"))
    current = latest_version(rental.select("rental_id", "inventory_id", "rental_date", "return_date", "last_update"), "rental_id", "last_update")
    periods = written(current.crossJoin(F.broadcast(latest))  # one row
                      .select("inventory_id", F.col("rental_date").alias("begin"), F.coalesce("return_date", "latest").alias("end"))
                      .where("begin < end and inventory_id is not null"), "periods")
    ends = F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    out = crossings(periods.select("inventory_id", F.explode(ends).alias("e")).select("inventory_id", "e.*", F.lit(1).alias("needed")),
                    ["inventory_id"], "needed")

    stocked = copies.groupBy("store_id", "film_id").agg(F.count("*").alias("copies"))
    shelf = copies.select("store_id", "film_id", "inventory_id").join(
        stocked.select(F.col("store_id").alias("s"), F.col("film_id").alias("f"), F.col("copies").alias("needed")),
        F.col("store_id").eqNullSafe(F.col("s")) & F.col("film_id").eqNullSafe(F.col("f"))).drop("s", "f")
    empty = crossings(written(out.join(shelf, "inventory_id").drop("inventory_id"), "copies-out"), ["store_id", "film_id"], "needed")
    # Every period that begins also ends, so the sum of all ends less that of all begins is their total length.
    length = F.sum(-F.col("change") * wall_clock_micros("at").cast("decimal(20,0)"))
    totals = empty.groupBy("store_id", "film_id").agg(F.count_if(F.col("change") > 0).alias("stockouts"), length.alias("length"))
    return (stocked.withColumns({"stockouts": F.lit(0).cast("bigint"), "length": F.lit(0).cast("decimal(38,0)")})
            .union(totals.select("store_id", "film_id", F.lit(0).cast("bigint"), "stockouts", F.col("length").cast("decimal(38,0)")))
            .groupBy("store_id", "film_id").agg(F.sum("copies").alias("copies"), F.sum("stockouts").alias("stockouts"),
                                                (F.sum("length").cast("double") / 3_600_000_000).alias("hours_out")))


def films_rented_together(rental: DataFrame, inventory: DataFrame, film: DataFrame, top: int = 10) -> DataFrame:
    """For each film, the ``top`` other films that most of its customers have rented too; ties go to the smaller id.

    Films are dealt into groups, and each group receives the baskets of its films' customers, once for all its films. Pairs are
    counted there, film by film, so that they are never shuffled themselves. A group with much to count is split by the
    other films, and a customer with very many films is dealt out in parts.
    """
    copies = inventory.select("inventory_id", "film_id").distinct().join(film.select("film_id").distinct(), "film_id", "left_semi")
    rented = rental.where("customer_id is not null").select("customer_id", "inventory_id")
    baskets = written(rented.join(copies, "inventory_id").groupBy("customer_id").agg(F.collect_set("film_id").alias("films"))
                      .withColumn("size", F.size("films").cast("long")))
    groups = max(1, math.ceil((baskets.agg(F.sum(F.col("size") * F.col("size"))).first()[0] or 0) / COUNTED))

    def dealt(column: Column, into: Column) -> Column:
        return F.pmod(F.xxhash64(column), into)

    into = F.lit(groups)
    own_groups = F.explode(F.array_distinct(F.transform("films", lambda x: dealt(x, into)))).alias("group")
    splits = (baskets.select("size", own_groups).groupBy("group")
              .agg(F.ceil(F.sum("size") / COUNTED).alias("splits")))
    parts = baskets.select("customer_id", "films", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / BASKET))).alias("part"))
    sent = (parts.repartition("customer_id", "part")
            .select("films", F.slice("films", (F.col("part") * BASKET + 1).cast("int"), F.lit(BASKET)).alias("others"), own_groups)
            .select("group", F.filter("films", lambda x: dealt(x, into) == F.col("group")).alias("films"), "others")
            .join(F.broadcast(splits), "group")  # one row per group
            .select("group", "films", "others", "splits", F.explode(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1)).alias("split"))
            .select("group", "split", "films", F.when(F.col("splits") == 1, F.col("others")).otherwise(
                F.filter("others", lambda x: dealt(x, F.col("splits")) == F.col("split"))).alias("others"))
            .where(F.size("others") > 0))

    def count(block: pa.Table) -> pa.Table:
        return _most_shared(block, top)

    counted = sent.groupBy("group", "split").applyInArrow(count, "film_id long, other_film_id long, customers long")
    # A film shares all its customers with itself.
    itself = F.col("film_id") == F.col("other_film_id")
    of_film = Window.partitionBy("film_id")
    return (counted.withColumns({"renters": F.max(F.when(itself, F.col("customers"))).over(of_film),
                                 "rank": F.row_number().over(of_film.orderBy(itself, F.desc("customers"), "other_film_id"))})
            .where(~itself & (F.col("rank") <= top))
            .select("film_id", "other_film_id", "customers", (F.col("customers") / F.col("renters")).alias("share"), "rank"))


def _most_shared(block: pa.Table, top: int) -> pa.Table:
    """``(film_id, other_film_id, customers)``: each film with itself and the ``top`` others that most rows of ``block`` pair it with.

    A row pairs each of its ``films`` with each of its ``others``.
    """
    films, others = block["films"].combine_chunks(), block["others"].combine_chunks()
    film, row = films.flatten().to_numpy(), pc.list_parent_indices(films).to_numpy()
    other, size = others.flatten().to_numpy(), pc.list_value_length(others).to_numpy().astype(np.int64)
    start = np.cumsum(size) - size
    order = np.argsort(film, kind="stable")
    film, row = film[order], row[order]
    found = []
    for rows in np.split(np.arange(len(film)), np.flatnonzero(np.diff(film)) + 1):
        this, of = film[rows[0]], row[rows]
        length = size[of]
        places = np.arange(length.sum()) + np.repeat(start[of] - (np.cumsum(length) - length), length)
        ids, customers = np.unique(other[places], return_counts=True)
        best = np.argsort(-customers, kind="stable")  # ids ascend, so ties go to the smaller one
        best = np.concatenate([best[ids[best] == this], best[ids[best] != this][:top]])
        found.append((np.full(len(best), this), ids[best], customers[best]))
    return pa.table(dict(zip(("film_id", "other_film_id", "customers"), map(np.concatenate, zip(*found)))))


# ---- The same reports stated in SQL over the source tables ----

FILM_STOCKOUTS_SQL = f"""
WITH cur AS ({CURRENT_RENTAL_SQL}),
copies AS (SELECT DISTINCT store_id, film_id, inventory_id FROM inventory),
stocked AS (SELECT store_id, film_id, count(*) AS copies FROM copies GROUP BY 1, 2),
periods AS (
  SELECT inventory_id, rental_date AS b, coalesce(return_date, (SELECT max(last_update) FROM rental)) AS e FROM cur),
marked AS (
  SELECT *, max(e) OVER (PARTITION BY inventory_id ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM periods WHERE b < e),
grouped AS (SELECT *, sum(CASE WHEN reached >= b THEN 0 ELSE 1 END) OVER (PARTITION BY inventory_id ORDER BY b, e ROWS UNBOUNDED PRECEDING) AS g
            FROM marked),
outs AS (SELECT inventory_id, g, min(b) AS b, max(e) AS e FROM grouped GROUP BY 1, 2),
events AS (
  SELECT store_id, film_id, t, sum(d) AS d FROM (
    SELECT c.store_id, c.film_id, o.b AS t, 1 AS d FROM outs o JOIN copies c USING (inventory_id)
    UNION ALL SELECT c.store_id, c.film_id, o.e, -1 FROM outs o JOIN copies c USING (inventory_id)) x GROUP BY 1, 2, 3 HAVING sum(d) <> 0),
running AS (
  SELECT *, sum(d) OVER w AS n, lead(t) OVER w AS following FROM events WINDOW w AS (PARTITION BY store_id, film_id ORDER BY t)),
empty AS (SELECT r.* FROM running r JOIN stocked s ON r.store_id IS NOT DISTINCT FROM s.store_id AND r.film_id IS NOT DISTINCT FROM s.film_id
          WHERE r.n = s.copies)
SELECT s.store_id, s.film_id, s.copies, CAST(count(e.t) AS BIGINT) AS stockouts,
       coalesce(sum(date_diff('microsecond', e.t, e.following)), 0) / 3600000000.0 AS hours_out
FROM stocked s LEFT JOIN empty e ON e.store_id IS NOT DISTINCT FROM s.store_id AND e.film_id IS NOT DISTINCT FROM s.film_id
GROUP BY 1, 2, 3
"""

FILMS_RENTED_TOGETHER_SQL = """
WITH rented AS (
  SELECT DISTINCT r.customer_id, i.film_id FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
  WHERE r.customer_id IS NOT NULL AND i.film_id IN (SELECT film_id FROM film)),
renters AS (SELECT film_id, count(*) AS n FROM rented GROUP BY 1),
pairs AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS customers
          FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY customers DESC, other_film_id) AS rank FROM pairs)
SELECT p.film_id, p.other_film_id, p.customers, CAST(p.customers AS DOUBLE) / n AS share, CAST(rank AS INT) AS rank
FROM ranked p JOIN renters r ON p.film_id = r.film_id WHERE rank <= 10
"""
