"""Loading the star schema into a warehouse.

``load_star_schema`` is the full refresh: it reads the sources once, writes the
five dimensions and then the fact, each in replace mode, and reports the rows
written. The fact is built from the dimensions *as written*, so the dimension
plans are not recomputed and the fact's lineage is short.

``restart_star_schema`` finishes a load that stopped part way. Every table a
load completes carries a tag derived from the sources it was built from; on
restart, a table that is complete and carries the tag of the current sources is
kept, anything else (missing, half written, or from an older load) is written
again. Restarting a finished load therefore writes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.plans.facts import fact_rental, star_sql
from starwright.plans.star import WAREHOUSE_TABLES, build_dimensions
from starwright.sources.sinks import FolderWarehouse, TableExistsError
from starwright.sources.tables import SourceTables

REPORT_SCHEMA = "table_name string, row_count bigint"

# Rows a full load writes per table, stated in SQL over the source tables.
STAR_SCHEMA_LOAD_SQL = star_sql("""
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_staff', count(*) FROM dim_staff
UNION ALL SELECT 'dim_film', count(*) FROM dim_film
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'fact_rental', count(*) FROM fact_rental
""")


def source_tag(spark: SparkSession, src: SourceTables, files_only: bool = False) -> str:
    """A fingerprint of the source tables.

    File-backed sources are fingerprinted from file metadata (path, length,
    modification time) without reading data; other sources (JDBC, views) by an
    order-independent checksum computed by Spark over their rows, unless
    ``files_only`` leaves them out.
    """
    h = hashlib.sha256()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in ["renter", "staff", "film", "film_language", "store", "address", "city",
                 "country", "inventory", "rental"]:
        df: DataFrame = getattr(src, name)
        files = {jvm.org.apache.hadoop.fs.Path(f).toUri().getPath(): f for f in df.inputFiles()}
        h.update(name.encode())
        if files:
            # One listing per folder instead of one status call per file.
            folders = sorted({f.rsplit("/", 1)[0] for f in df.inputFiles()})
            seen = 0
            for folder in folders:
                p = jvm.org.apache.hadoop.fs.Path(folder)
                for st in sorted(p.getFileSystem(conf).listStatus(p), key=lambda x: x.getPath().toString()):
                    path = st.getPath().toUri().getPath()
                    if path in files:
                        seen += 1
                        h.update(f"{path}|{st.getLen()}|{st.getModificationTime()}".encode())
            if seen != len(files):
                raise RuntimeError(f"source files of {name} changed while being listed")
        elif not files_only:
            row = df.select(F.count(F.lit(1)).alias("n"),
                            F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
                                  .cast("decimal(38,0)")).alias("s")).first()
            h.update(f"{row['n']}|{row['s']}".encode())
    return h.hexdigest()[:24]


def _report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, REPORT_SCHEMA)


def stable_sources(src: SourceTables) -> SourceTables:
    """Sources that read the same rows every time they are evaluated.

    File-backed tables already do. A table read from a live database (no input
    files) is checkpointed once, so the dimensions and the fact of one load
    see a single snapshot of it.
    """
    changed = {}
    for name in ["renter", "staff", "film", "film_language", "store", "address", "city", "country",
                 "inventory", "rental"]:
        df = getattr(src, name)
        if not df.inputFiles():
            changed[name] = df.checkpoint(eager=True)
    return src.replace(**changed) if changed else src


def _write_tables(spark: SparkSession, src: SourceTables, warehouse: FolderWarehouse,
                  keep_complete: bool, fact_bucket_by: tuple[str, int] | None = None) -> DataFrame:
    src = stable_sources(src)
    tag = source_tag(spark, src)
    files_before = source_tag(spark, src, files_only=True)
    dims = build_dimensions(src)
    counts = []
    for name in WAREHOUSE_TABLES[:-1]:
        done = keep_complete and warehouse.is_complete(name) and warehouse.load_tag(name) == tag
        if not done:
            warehouse.write(dims[name], name, "replace", tag=tag)
        counts.append((name, warehouse.read(name).count()))
    name = "fact_rental"
    done = keep_complete and warehouse.is_complete(name) and warehouse.load_tag(name) == tag
    if not done:
        # Build the fact from the dimensions as written: short lineage, no recomputation.
        fact = fact_rental(src.rental, src.inventory, warehouse.read("dim_date"),
                           warehouse.read("dim_film"), warehouse.read("dim_staff"),
                           warehouse.read("dim_store"))
        if fact_bucket_by:
            warehouse.write(fact, name, "replace", tag=tag, bucket_by=fact_bucket_by)
        else:
            warehouse.write(fact, name, "replace", tag=tag)
    counts.append((name, warehouse.read(name).count()))
    if source_tag(spark, src, files_only=True) != files_before:
        # File sources are read lazily by several jobs; if their files changed
        # while the load ran, the tables may mix two versions of the sources.
        raise RuntimeError("source files changed during the load; run it again")
    return _report(spark, counts)


def load_star_schema(spark: SparkSession, src: SourceTables, warehouse: FolderWarehouse,
                     fact_bucket_by: tuple[str, int] | None = None) -> DataFrame:
    """Full refresh of all six warehouse tables; returns ``(table_name, row_count)``.

    Dimensions are written before the fact. A NULL ``rental_date`` fails the
    date dimension's write, so the fact is never written in that case. The six
    replacements are not one transaction: readers may see some tables new and
    some old while the load runs. ``fact_bucket_by = (column, buckets)``
    stores the fact bucketed (catalog warehouses), for example by
    ``sk_store`` so per-store reports need no shuffle.
    """
    return _write_tables(spark, src, warehouse, keep_complete=False, fact_bucket_by=fact_bucket_by)


def restart_star_schema(spark: SparkSession, src: SourceTables, warehouse: FolderWarehouse,
                        fact_bucket_by: tuple[str, int] | None = None) -> DataFrame:
    """Finish a stopped load: rewrite only tables not completed from the current sources."""
    return _write_tables(spark, src, warehouse, keep_complete=True, fact_bucket_by=fact_bucket_by)


def create_if_absent(spark: SparkSession, src: SourceTables, warehouse: FolderWarehouse) -> DataFrame:
    """Write each warehouse table in fail-if-exists mode, going on past refusals.

    Returns ``(table_name, created, row_count)``: ``created`` is false for a
    table that already existed, which is left unchanged. The count of a table
    that another load left unfinished is NULL.
    """
    src = stable_sources(src)
    dims = build_dimensions(src)
    rows = []
    for name in WAREHOUSE_TABLES:
        created = True
        try:
            if name == "fact_rental":
                df = fact_rental(src.rental, src.inventory, dims["dim_date"], dims["dim_film"],
                                 dims["dim_staff"], dims["dim_store"])
            else:
                df = dims[name]
            warehouse.write(df, name, "fail")
        except TableExistsError:
            created = False
        rows.append((name, created, warehouse.read(name).count() if warehouse.is_complete(name) else None))
    return spark.createDataFrame(rows, "table_name string, created boolean, row_count bigint")


def export_star_schema_jdbc(spark: SparkSession, src: SourceTables, url: str, schema: str,
                            properties: dict[str, str] | None = None, batch_size: int = 10_000,
                            num_partitions: int | None = None) -> DataFrame:
    """Replace the six tables in a database schema over JDBC, in batches.

    Returns ``(table_name, row_count)`` with the row counts read back from the
    database. Batch size and connection count do not change the result.
    """
    from starwright.sources.jdbc import read_jdbc_query, write_jdbc_table

    src = stable_sources(src)
    dims = build_dimensions(src)
    tables = dict(dims)
    tables["fact_rental"] = fact_rental(src.rental, src.inventory, dims["dim_date"],
                                        dims["dim_film"], dims["dim_staff"], dims["dim_store"])
    counts = []
    for name in WAREHOUSE_TABLES:
        qualified = f"{schema}.{name}"
        write_jdbc_table(tables[name], url, qualified, "overwrite", properties, batch_size,
                         num_partitions)
        n = read_jdbc_query(spark, url, f"SELECT COUNT(*) AS n FROM {qualified}", properties).first()[0]
        counts.append((name, int(n)))
    return _report(spark, counts)
