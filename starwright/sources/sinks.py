"""Writing warehouse tables.

A :class:`FolderWarehouse` keeps each table as a folder of Parquet files under
one root (``<root>/<table>``), written by Spark's file commit protocol:

* ``replace`` overwrites the table (``mode("overwrite")``);
* ``append`` adds files and creates the table when absent;
* ``fail`` refuses to touch an existing table (``mode("errorifexists")``).

A table counts as *complete* only when its write committed: the writer drops a
``_COMPLETE`` marker after Spark's commit (Spark's own ``_SUCCESS`` marker is
accepted too, where the cluster writes it), so a write that stopped half way
is never taken for a finished table. A replacing write starts by clearing the
folder, markers included. Each completed write can also record which load
produced it (a *load tag*), so that a restarted load can tell tables of the
current load from older ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}
LOAD_TAG_PREFIX = "_LOADTAG_"
COMPLETE_MARKER = "_COMPLETE"


# Spark's names for a conflict with an existing table, the only error reported as one.
ALREADY_EXISTS = {"PATH_ALREADY_EXISTS", "TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_ALREADY_EXISTS"}


class TableExistsError(RuntimeError):
    """A fail-if-exists write met an existing table."""


class FolderWarehouse:
    """Warehouse tables as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created: set[str] = set()

    # -- file-system helpers (Hadoop FileSystem, so any shared store works) --
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """True when a folder of that name exists, complete or not."""
        fs, p = self._fs_path(self.path(name))
        return fs.exists(p)

    def tables_in(self, name: str) -> list[str]:
        """Names of the tables stored below ``name``, complete or not."""
        fs, p = self._fs_path(self.path(name))
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []

    def remove(self, name: str) -> None:
        """Delete a table that this object created; any other is refused."""
        if name not in self._created:
            raise ValueError(f"table {name} was not created here")
        fs, p = self._fs_path(self.path(name))
        fs.delete(p, True)

    def is_complete(self, name: str) -> bool:
        for marker in (COMPLETE_MARKER, "_SUCCESS"):
            fs, p = self._fs_path(f"{self.path(name)}/{marker}")
            if fs.exists(p):
                return True
        return False

    def load_tag(self, name: str) -> str | None:
        """The tag of the load that completed this table, if any."""
        fs, p = self._fs_path(self.path(name))
        if not fs.exists(p):
            return None
        for status in fs.listStatus(p):
            n = status.getPath().getName()
            if n.startswith(LOAD_TAG_PREFIX):
                return n[len(LOAD_TAG_PREFIX):]
        return None

    def _touch(self, name: str, marker: str) -> None:
        fs, p = self._fs_path(f"{self.path(name)}/{marker}")
        fs.create(p, True).close()

    # -- reads and writes --
    def read(self, name: str) -> DataFrame:
        if not self.is_complete(name):
            raise FileNotFoundError(f"table {name} is missing or unfinished under {self.root}")
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str, mode: str = "replace", tag: str | None = None,
              partition_by: list[str] | None = None, bucket_by: tuple[str, int] | None = None) -> None:
        """Write ``df`` as table ``name`` in ``replace``, ``append`` or ``fail`` mode.

        Bucketed tables need the catalog (:class:`CatalogWarehouse`).
        """
        if bucket_by:
            raise ValueError("bucketed tables need a catalog warehouse")
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}; use one of {sorted(WRITE_MODES)}")
        if mode == "fail" and self.exists(name):
            raise TableExistsError(f"table {name} already exists under {self.root}")
        writer = df.write.mode(WRITE_MODES[mode])
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(self.path(name))
        except AnalysisException as exc:
            if mode == "fail" and exc.getCondition() in ALREADY_EXISTS:
                raise TableExistsError(str(exc)) from exc
            raise
        if mode == "fail":
            self._created.add(name)
        self._touch(name, COMPLETE_MARKER)
        if tag is not None:
            self._touch(name, LOAD_TAG_PREFIX + tag)


def write_folder(df: DataFrame, path: str, mode: str = "replace",
                 partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet files under ``path`` with a warehouse write mode."""
    writer = df.write.mode(WRITE_MODES[mode])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class CatalogWarehouse:
    """Warehouse tables as managed tables of the Spark catalog, in one database.

    Same interface as :class:`FolderWarehouse`. A table appears in the catalog
    only when its write has committed, so an existing table is a complete one;
    the load tag is kept as a table property.
    """

    TAG_PROPERTY = "starwright.load_tag"

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.database)

    def is_complete(self, name: str) -> bool:
        return self.exists(name)

    def load_tag(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect():
            if row["key"] == self.TAG_PROPERTY:
                return row["value"]
        return None

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise FileNotFoundError(f"table {name} is missing from database {self.database}")
        return self.spark.table(self.qualified(name))

    def write(self, df: DataFrame, name: str, mode: str = "replace", tag: str | None = None,
              partition_by: list[str] | None = None, bucket_by: tuple[str, int] | None = None) -> None:
        """Write ``df`` as table ``name`` in ``replace``, ``append`` or ``fail`` mode.

        ``bucket_by = (column, buckets)`` stores the table hash-bucketed (and
        sorted) by that column, so later joins and aggregations on it read the
        table already co-located and skip their shuffle.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}; use one of {sorted(WRITE_MODES)}")
        if mode == "fail" and self.exists(name):
            raise TableExistsError(f"table {name} already exists in database {self.database}")
        writer = df.write.mode(WRITE_MODES[mode]).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            column, buckets = bucket_by
            writer = writer.bucketBy(buckets, column).sortBy(column)
        try:
            writer.saveAsTable(self.qualified(name))
        except AnalysisException as exc:
            if mode == "fail" and exc.getCondition() in ALREADY_EXISTS:
                raise TableExistsError(str(exc)) from exc
            raise
        if tag is not None:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES "
                           f"('{self.TAG_PROPERTY}' = '{tag}')")
