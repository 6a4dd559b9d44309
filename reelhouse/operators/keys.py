"""Keys: first row per key, stable surrogate ids, insert-if-absent.

All three avoid a single-task global sort or window. ``first_per_key`` is an
aggregate (``min`` of a struct led by the ordering column), so each map task
pre-reduces its rows before the shuffle and a hot key costs one row per task.
``assign_keys`` numbers new natural keys in sorted order with a distributed
sort, per-task counts (one small row per task) and cumulative offsets, instead
of ``row_number()`` over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import staged


def first_per_key(df: DataFrame, keys: Sequence[str], order: str,
                  descending: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the smallest (or largest) ``order`` value."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    packed = F.struct(F.col(order).alias("__o"), *[F.col(c) for c in rest])
    agg = F.max(packed) if descending else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("__r"))
            .select(*keys, F.col("__r.__o").alias(order), *[F.col(f"__r.{c}").alias(c) for c in rest]))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """``target`` plus the rows whose key it lacks; within the batch the first by ``order`` wins."""
    new = first_per_key(rows, keys, order).join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def assign_keys(rows: DataFrame, key: str, id_col: str, start: int,
                existing: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Give integer ids to the distinct values of ``key``.

    Known keys (in ``existing``: ``key``, ``id_col``) keep their ids. New keys,
    in ascending ``key`` order, get the next ids after the largest existing one
    (or from ``start`` when nothing exists). Gapless and deterministic, so a
    rerun gives the same ids. Returns ``key``, ``id_col`` and ``is_new``.
    """
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
    if existing is not None:
        known = existing.select(key, id_col)
        new = keys.join(known.select(key), key, "left_anti")
        base = F.coalesce(known.select(F.max(id_col)).scalar(), F.lit(start - 1)).cast("long")
    else:
        known = None
        new = keys
        base = F.lit(start - 1).cast("long")
    numbered = _number_in_order(new, key, id_col, base, partitions)
    if known is None:
        return numbered
    kept = known.join(keys, key, "inner").select(key, id_col, F.lit(False).alias("is_new"))
    return kept.unionByName(numbered)


def carry_ids(known: DataFrame, current: DataFrame, key: str, id_col: str, owner: Column) -> DataFrame:
    """``known`` (``key``, ``id_col``) with ids of vanished keys moved to new keys of the same ``owner``.

    An event that waited for its session has another key once it is paired. Its
    first new key takes over the id of its first vanished one, and so on; keys
    that find no id to take over are left to :func:`assign_keys`.
    """
    place = F.row_number().over(Window.partitionBy("_owner").orderBy(key))
    numbered = lambda df: df.withColumn("_owner", owner).withColumn("_place", place)
    gone = numbered(known.select(key, id_col).join(current.select(key), key, "left_anti"))
    fresh = numbered(current.select(key).join(known.select(key), key, "left_anti"))
    moved = gone.withColumnRenamed(key, "_old").join(fresh, ["_owner", "_place"]).select("_old", F.col(key).alias("_new"))
    return (known.select(key, id_col).join(moved, F.col(key) == F.col("_old"), "left")
            .select(F.coalesce("_new", key).alias(key), id_col))


def _number_in_order(new: DataFrame, key: str, id_col: str, base,
                     partitions: int | None) -> DataFrame:
    """Number the distinct ``key`` values of ``new`` as ``base + rank`` (1-based, ascending).

    The keys are sorted once and stored with their place: the number of their
    task above the lowest 33 bits, their row in it below.
    """
    ordered = new.repartitionByRange(partitions, key).sortWithinPartitions(key) if partitions else new.orderBy(key)
    placed = staged(ordered.select(key, F.monotonically_increasing_id().alias("_place")), "numbered")
    task, row = F.shiftright("_place", 33).alias("_task"), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(task).agg(F.count("*").alias("_n"))
    # One row per task: the running count of keys in earlier tasks.
    offsets = sizes.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_off"))
    return (placed.select(key, task, row.alias("_row")).join(F.broadcast(offsets), "_task")
            .select(key, (base + F.col("_off") + F.col("_row") + 1).cast("long").alias(id_col),
                    F.lit(True).alias("is_new")))
