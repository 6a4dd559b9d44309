"""Web archives (WARC 1.1): writing pages with revisit records, and reading them back in parallel.

Archives are plain Spark text output: every record is one row and the row
separator is the blank line that ends a record. They are read in splits, cut
wherever the version line of a record appears. A payload can contain that line
too, so each task only proposes boundaries: where a record would start and
where its length says the next one starts. From the start of each file, pointer
jumping over these links marks the boundaries that can be reached; the others
lie inside payloads, and their text goes back to the record around them.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.shared import read_table, small_batches, stored
from reelhouse.sources.store import warehouse_root

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
CANDIDATE_SCHEMA = ("file string, split long, at long, size long, expected long, type string, record_id string, "
                    "refers_to string, uri string, payload_digest string, payload_bytes long, body_at int, body_bytes int, payload binary")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0, captured_at: dt.datetime | None = None) -> None:
    """Write (page_id, url, html) to ``path``, one record per row.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one
    with the smallest page_id is written in full; the others become revisit
    records that name it and carry its digest and length. A null html is an
    empty payload; a row without a page_id is always written in full. Records are
    dated ``captured_at`` (with a time zone), or else the time of this call.
    """
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    small_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def digest(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda b: payload_digest(bytes(b)))

    body = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    marked = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.octet_length(body).alias("n_bytes"), digest(body).alias("digest"))
    groups = (marked.where((F.col("n_bytes") >= min_revisit_bytes) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Stored, so that Spark knows how few there are and need not shuffle the pages for them.
    found = marked.join(stored(groups, "repeated-payloads"), "digest", "left")
    revisit = F.col("page_id") > F.col("first_id")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    one_line = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    header = F.concat(
        F.lit(VERSION), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("page_id"))), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", one_line),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", name(F.col("first_id"))), line("X-Payload-Length", F.col("n_bytes").cast("string")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("n_bytes").cast("string"))), F.lit("\r\n"))
    found.select(F.concat(header, F.when(revisit, "").otherwise(F.col("html"))).alias("value")).write.option("lineSep", END).text(path)


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """One row for each appearance of the version line: its place in the split, its size, and the size its header claims.

    ``payload`` is all that follows the version line; a whole record has its body at ``body_at``.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place: dict[tuple[str, int], int] = {}
        for batch in batches:
            rows = []
            for file, split, value in zip(batch["file"], batch["split"], batch["value"]):
                if split == 0 and not value and (file, split) not in place:
                    place[file, split] = 0  # nothing precedes the first version line of a file
                    continue
                at = place.get((file, split), 0)
                head, gap, rest = (value := bytes(value)).partition(b"\r\n\r\n")
                fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n") if ": " in x)
                length = fields.get("Content-Length", "")
                good = gap and length.isdecimal() and "WARC-Type" in fields
                expected = len(VERSION) + len(head) + 4 + int(length) + len(END) if good else None
                size = len(value) + len(VERSION)
                whole = good and expected == size
                body = rest[:int(length)] if whole else b""  # others are judged once their neighbours are known
                full = int(fields.get("X-Payload-Length", length)) if good else None
                rows.append((file, split, at, size, expected, fields.get("WARC-Type"), fields.get("WARC-Record-ID"), fields.get("WARC-Refers-To"),
                             fields.get("WARC-Target-URI"), payload_digest(body) if whole and fields["WARC-Type"] != "revisit" else
                             fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), full, len(head) + 4, len(body), value))
                place[file, split] = at + size
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in CANDIDATE_SCHEMA.split(", ")]).astype({"expected": "Int64", "payload_bytes": "Int64"})

    small_batches(spark)
    cut = spark.read.option("lineSep", VERSION).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("value"))
    return cut.mapInPandas(parse, CANDIDATE_SCHEMA)


def reachable(starts: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Which of the sorted offsets ``starts`` are reached from the first one over the links to ``following``.

    Pointer jumping: every round doubles the length of all jumps, so a chain of
    n records takes log2(n) rounds.
    """
    n = len(starts)
    at = np.searchsorted(starts, following)
    jump = np.append(np.where((at < n) & (starts[np.minimum(at, n - 1)] == following), at, n), n)
    seen = np.zeros(n + 1, bool)
    seen[0] = True
    while True:
        reached = seen.copy()
        reached[jump[seen]] = True
        if (reached == seen).all() and (jump[jump] == jump).all():
            return seen[:n]
        seen, jump = reached, jump[jump]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``: type, record_id, refers_to, uri, payload_digest, payload_bytes and payload.

    Digests are computed from the payloads read; a revisit record has no payload
    and reports those of the record it refers to. Bytes that no chain of records
    from a file's start reaches belong to the record before them.
    """
    found = stored(candidates(spark, path), "record-candidates")

    def odd_ones(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """For one file: the candidates that aren't whole records, each with the record it belongs to."""
        rows = rows.sort_values(["split", "at"], ignore_index=True)
        start = rows["size"].cumsum().to_numpy() - rows["size"].to_numpy()
        real = reachable(start, start + rows["expected"].fillna(-1).to_numpy().astype(np.int64))
        owner = start[np.maximum.accumulate(np.where(real, np.arange(len(rows)), 0))]
        odd = ~real | (rows["expected"] != rows["size"]).fillna(True).to_numpy().astype(bool)
        return rows[["file", "split", "at"]].assign(start=start, owner=owner)[odd]

    place = ["file", "split", "at"]
    odd = stored(found.select(*place, "size", "expected").groupBy("file").applyInPandas(
        odd_ones, "file string, split long, at long, start long, owner long"), "split-records")
    columns = ["type", "record_id", "refers_to", "uri", "payload_digest", "payload_bytes", "payload"]
    body = F.substring("payload", F.col("body_at") + 1, F.col("body_bytes"))
    whole = found.join(odd.select(*place), place, "left_anti").select(*columns[:-1], body.alias("payload"))

    def join_pieces(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """One record whose payload holds version lines."""
        rows = rows.sort_values("start")
        first = rows.iloc[0]
        raw = VERSION.encode().join(map(bytes, rows["payload"]))
        payload = raw.partition(b"\r\n\r\n")[2]
        payload = payload[:int(first["payload_bytes"])] if pd.notna(first["payload_bytes"]) else payload
        return pd.DataFrame([(first["type"], first["record_id"], first["refers_to"], first["uri"], payload_digest(payload), len(payload), payload)], columns=columns)

    schema = ", ".join(c for c in CANDIDATE_SCHEMA.split(", ") if c.split()[0] in columns)
    order = [c.split()[0] for c in schema.split(", ")]
    joined = found.join(odd, place).groupBy("file", "owner").applyInPandas(lambda k, r: join_pieces(k, r)[order], schema)
    return whole.unionByName(joined)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the archives hold of every page once written and read back."""
    path = warehouse_root(spark, "web-archive")
    write_warc(read_table(spark, source_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_warc(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
