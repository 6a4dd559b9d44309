"""Events that a feed delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.feeds import FEED_IDS
from ..sources.store import TableStore, staged

EVENT_FEEDS = ["raw_streaming_logs", "raw_ad_impressions"]


def split_resent(feed: DataFrame, row_id: str, landed_at: str = "fecha_ingesta") -> tuple[DataFrame, DataFrame]:
    """The rows of ``feed`` to keep, and (raw_row_id, original_row_id) of the rows that were sent again.

    Rows are one event when all other columns are equal, NULL with NULL; the
    lowest ``row_id`` is the original. Only ids and digests are grouped, and only
    events that were sent again are stored and joined back.
    """
    # Null fields are left out of the JSON text, so a NULL differs from an empty text.
    content = F.to_json(F.struct(*[c for c in feed.columns if c not in (row_id, landed_at)]))
    events = feed.select(F.col(row_id).alias("raw_row_id"), F.unhex(F.sha2(content, 256)).alias("event"))
    repeated = events.groupBy("event").agg(F.min("raw_row_id").alias("original_row_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    resent = staged(events.join(repeated, "event").where("raw_row_id <> original_row_id").select("raw_row_id", "original_row_id"), "resent-rows")
    return feed.join(resent, F.col(row_id) == F.col("raw_row_id"), "left_anti"), resent


def find_resent_records(feeds: dict[str, DataFrame], store: TableStore, layer: str) -> DataFrame:
    """Publish each feed without re-sent rows in ``layer`` and return these rows with their originals."""
    found = []
    for name, feed in feeds.items():
        kept, resent = split_resent(feed, FEED_IDS[name])
        store.publish(layer, name, kept)
        found.append(resent.select(F.lit(name).alias("source_table"), "raw_row_id", "original_row_id"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
