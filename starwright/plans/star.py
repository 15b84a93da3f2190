"""The whole star schema as one set of lazily planned DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starwright.plans import dimensions as dims
from starwright.plans.facts import fact_rental
from starwright.sources.tables import SourceTables

# Warehouse tables in load order: dimensions first, the fact last.
WAREHOUSE_TABLES = ["dim_customer", "dim_staff", "dim_film", "dim_date", "dim_store", "fact_rental"]


@dataclass(frozen=True)
class StarSchema:
    dim_customer: DataFrame
    dim_staff: DataFrame
    dim_film: DataFrame
    dim_date: DataFrame
    dim_store: DataFrame
    fact_rental: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def build_dimensions(src: SourceTables) -> dict[str, DataFrame]:
    """The five dimensions of ``src``, keyed by table name."""
    return {
        "dim_customer": dims.dim_customer(src.renter),
        "dim_staff": dims.dim_staff(src.staff),
        "dim_film": dims.dim_film(src.film, src.film_language),
        "dim_date": dims.dim_date(src.rental),
        "dim_store": dims.dim_store(src.store, src.staff, src.address, src.city, src.country),
    }


def build_star(src: SourceTables, rental: DataFrame | None = None) -> StarSchema:
    """Dimensions from all of ``src``; the fact from ``rental`` (default: all rentals)."""
    d = build_dimensions(src)
    fact = fact_rental(src.rental if rental is None else rental, src.inventory, d["dim_date"],
                       d["dim_film"], d["dim_staff"], d["dim_store"])
    return StarSchema(fact_rental=fact, **d)
