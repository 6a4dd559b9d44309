"""A versioned Parquet table store for the warehouse layers.

Each table lives under ``<root>/<layer>/<name>/``. A publish writes a complete
new version to a fresh folder and then adds a pointer (an empty marker file
named after the version); readers resolve the newest pointer, so they see the previous or the new
version, never a mix, and a failed write leaves the current version intact.
Appends (the raw layer, change history) go into one fixed folder per table
through Spark's commit protocol. The store never deletes: resetting a table
publishes an empty version, and old versions stay for the operator to expire.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_POINTERS = "_pointers"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark knows."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ----------------------------------------------------------------- paths
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def current_version(self, layer: str, name: str) -> str | None:
        """Folder name of the table's current version, or None for a table never written.

        Pointers are empty marker files named after the version they point to;
        resolving one is a directory listing on the driver, not a Spark job.
        """
        fs, hpath = self._fs(f"{self.path(layer, name)}/{_POINTERS}")
        if not fs.exists(hpath):
            return None
        names = [st.getPath().getName() for st in fs.listStatus(hpath)]
        names = [n for n in names if not n.startswith((".", "_"))]
        return max(names) if names else None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    def _point(self, layer: str, name: str, version: str) -> None:
        fs, hpath = self._fs(f"{self.path(layer, name)}/{_POINTERS}/{version}")
        fs.create(hpath, False).close()

    @staticmethod
    def _new_version(kind: str) -> str:
        # Sortable: the newest pointer record names the current folder.
        return f"{time.time_ns():020d}-{kind}-{uuid.uuid4().hex[:8]}"

    # ------------------------------------------------------------ versioned
    def publish(self, layer: str, name: str, df: DataFrame, unique_key: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the new version of a table, then switch readers to it.

        With ``unique_key`` the written version is checked first and a duplicate
        key aborts the switch (readers keep the previous version).
        """
        version = self._new_version("v")
        target = f"{self.path(layer, name)}/{version}"
        df.write.mode("errorifexists").parquet(target)
        written = self.spark.read.parquet(target)
        if unique_key:
            dups = written.groupBy(*unique_key).count().where(F.col("count") > 1).limit(1).count()
            if dups:
                raise ValueError(f"{layer}.{name}: key {list(unique_key)} is not unique; not published")
        self._point(layer, name, version)
        return written

    def read(self, layer: str, name: str) -> DataFrame:
        version = self.current_version(layer, name)
        if version is None:
            raise FileNotFoundError(f"{layer}.{name} has never been written under {self.root}")
        return self.spark.read.parquet(f"{self.path(layer, name)}/{version}")

    def reset(self, layer: str, name: str, schema: T.StructType, append_only: bool = False) -> None:
        """Empty a table: its next version is an empty one with ``schema``."""
        version = self._new_version("a" if append_only else "v")
        self.spark.createDataFrame([], schema).write.parquet(f"{self.path(layer, name)}/{version}")
        self._point(layer, name, version)

    # --------------------------------------------------------------- append
    def append(self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows to an append-only table; each append commits as one job.

        Appends go to the table's current append folder; a table whose current
        version was published whole starts a new append folder seeded with it.
        """
        version = self.current_version(layer, name)
        if version is None or "-a-" not in version:
            fresh = self._new_version("a")
            seed = df if version is None else self.read(layer, name).unionByName(df)
            writer = seed.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(f"{self.path(layer, name)}/{fresh}")
            self._point(layer, name, fresh)
            return
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(layer, name)}/{version}")

    def replace_part(self, layer: str, name: str, df: DataFrame, column: str, value: str) -> None:
        """Make ``df`` the only rows of a table with ``column`` = ``value``; without rows that part is empty."""
        df.drop(column).write.mode("overwrite").parquet(f"{self.path(layer, name)}/parts/{column}={quote(value, safe='')}")

    def read_parts(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(layer, name)}/parts")


def local_root(spark: SparkSession, prefix: str = "run-") -> str:
    """A fresh folder for a single-machine session whose checkpoint folder is unset.

    On a cluster the shared ``spark.checkpoint.dir`` is required instead; a
    machine-local folder would not be visible to the executors.
    """
    import tempfile

    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for warehouse runs")
    return tempfile.mkdtemp(prefix=prefix, dir=os.environ.get("TMPDIR", "/tmp"))


def warehouse_root(spark: SparkSession, name: str = "warehouse") -> str:
    """A fresh warehouse folder under the session's shared checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured.rstrip("/") if configured else local_root(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back, which cuts its lineage."""
    path = warehouse_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
