"""Spark session settings the warehouse jobs rely on.

The jobs assume UTC session time (event dates and hours are UTC calendar
values) and adaptive query execution: AQE turns a sort-merge join into a
broadcast only after it has measured the small side at run time, and splits
skewed shuffle partitions (one title or ad can carry a large share of the
playback and impression rows).

Shuffled events are compressed well: sorting them takes 20 to 40 times their
shuffled size in memory. So shuffles start with many partitions, which AQE joins
up to a small size. A task then holds about as much with large feeds as with small ones.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings every job expects; applied by :func:`configure` and :func:`build_session`.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(32 * 1024 * 1024),
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Broadcast only what the optimizer or AQE has measured below this size.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`WAREHOUSE_CONF` to a running session (runtime SQL confs only)."""
    for key, value in WAREHOUSE_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static conf on a shared session: keep the cluster's value
            pass
    return spark


def build_session(app_name: str = "reelhouse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings.

    ``master`` is left to the launcher unless given (tests pass ``local[N]``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in WAREHOUSE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only when the cluster has
    not named one is ``fallback`` used (and then also set on the context), as in
    tests on one machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not fallback:
        raise ValueError("spark.checkpoint.dir is unset and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def scratch_path(spark: SparkSession, name: str, fallback: str | None = None) -> str:
    """A fresh, unique folder under the checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark, fallback), f"{name}-{uuid.uuid4().hex[:12]}")
