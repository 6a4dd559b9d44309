"""Helpers shared by the text operators: reading, storing between steps, word splitting."""

from __future__ import annotations

import sys
import types

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.store import warehouse_root

#: Separators of words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[ \t-\r]+"

#: Rows that a side may have at most to be broadcast after it was counted (a few dozen MB of ids and hashes).
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of ``source_dir``, from any file system Spark can read."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the session's shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a reread instead of a
    recomputation, and gives Spark the real size of the table for later joins.
    """
    path = warehouse_root(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if a count shows at most ``rows`` rows; else as it is (shuffled join)."""
    return F.broadcast(df) if df.count() <= rows else df


def words(text: Column) -> Column:
    """The words of a text: its maximal runs of characters other than :data:`BLANKS`; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def with_text_size(df: DataFrame) -> DataFrame:
    """Bring ``n_chars``, if the table has it, in line with a changed ``text``."""
    return df.withColumn("n_chars", F.char_length("text").cast(df.schema["n_chars"].dataType)) if "n_chars" in df.columns else df


def worker_state(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, so later tasks on it find what earlier ones computed.

    A worker holds the state of one operator at a time: workers are reused, and
    what another one left would take memory that this one needs.
    """
    module = sys.modules.setdefault("text_worker_state", types.ModuleType("text_worker_state"))
    for other in [k for k in vars(module) if k != name and not k.startswith("__")]:
        delattr(module, other)
    return vars(module).setdefault(name, {})


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand texts to Python in batches of at most ``rows``, which bounds a worker's memory with long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
