"""Table operators checked against brute-force versions on small frames with odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

from pyspark.sql import functions as F

from reelhouse.operators.interval import attribute_latest, attribute_points, count_containing
from reelhouse.operators.keys import assign_keys, first_per_key
from reelhouse.operators.substring import names_found_in


def _like(text: str, name: str) -> bool:
    pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in name)
    return re.search(pattern, text, flags=re.S) is not None


def test_names_found_in_matches_brute_force(spark):
    # Made-up credits and names for the test, with wildcards, a backslash and short names.
    texts = ["Anabel Rosa", "Los Caortoma, Mira", "Pe_dro & Co", "Zoë Ölund", "back\\slash band", "A"]
    names = ["Ana", "Rosa", "Mira", "Pe_dro", "P%o", "Zoë", "Ölund", "x", "A", "__", "%", "_" * 30,
             "back\\slash", "slash\\", "Caort", "Nobody", "an", "o C", "Los Caortoma, Mira"]
    got = {r["n"]: r["found"] for r in names_found_in(
        spark.createDataFrame([(n,) for n in names] + [(None,)], "n string"), "n",
        spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string"), "t").collect()}
    want = {n: any(_like(t, n) for t in texts) for n in names}
    assert got == want


def test_attribute_points_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    sessions, points = [], []
    for i in range(120):
        user, item = rng.choice("ab"), rng.choice([1, 2, None])
        start = base + dt.timedelta(minutes=rng.randint(0, 6000))
        kind = rng.random()
        end = (None if kind < 0.1 else start - dt.timedelta(minutes=5) if kind < 0.15
               else start + dt.timedelta(days=5) if kind < 0.2 else start + dt.timedelta(minutes=rng.randint(0, 300)))
        sessions.append((i, user, item, start, end))
    for j in range(300):
        ts = None if j % 50 == 0 else base + dt.timedelta(minutes=rng.randint(-100, 6500))
        points.append((j, rng.choice(["a", "b", None]), rng.choice([1, 2]), ts))
    # A point exactly on both bounds of a session.
    sessions.append((999, "a", 1, base, base))
    points.append((999, "a", 1, base))
    sdf = spark.createDataFrame(sessions, "sid long, u string, item long, s timestamp, e timestamp")
    pdf = spark.createDataFrame(points, "pid long, u string, item long, t timestamp")
    out = attribute_points(pdf, sdf, keys=["u", "item"], point_ts="t",
                           start="s", end="e", interval_cols=["sid"])
    got = sorted((r["pid"], r["sid"] if r["sid"] is not None else -1) for r in out.collect())
    want = []
    for pid, u, item, t in points:
        hits = [sid for sid, su, si, s, e in sessions
                if u is not None and item is not None and t is not None and su == u and si == item
                and s <= t and (e is None or t <= e)]
        want += [(pid, h) for h in hits] or [(pid, -1)]
    assert got == sorted(want)


def test_endless_intervals_do_not_multiply_points(spark):
    """Counts and the latest interval agree with all pairings, but points stay single."""
    at = lambda minutes: dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minutes)
    intervals = [(i, "a", at(i), None) for i in range(50)] + [(100, "a", at(60), at(70)), (101, "a", at(60), at(70)), (102, "a", at(45), at(9000)), (103, "b", at(5), at(4))]
    points = [(1, "a", at(30)), (2, "a", at(60)), (3, "a", at(71)), (4, "a", at(-1)), (5, "b", at(5)), (6, None, at(5)), (7, "a", None)]
    idf = spark.createDataFrame(intervals, "i long, k string, s timestamp, e timestamp")
    pdf = spark.createDataFrame(points, "p long, k string, t timestamp")
    inside = dict(keys=["k"], point_ts="t", start="s", end="e")
    counts = [(r["p"], r["n"]) for r in count_containing(pdf, idf, **inside, count_col="n").collect()]
    assert sorted(counts) == [(1, 31), (2, 53), (3, 51), (4, 0), (5, 0), (6, 0), (7, 0)]
    pairs = [(r["p"], r["i"]) for r in attribute_points(pdf, idf, **inside, interval_cols=["i"]).collect()]
    assert len(pairs) == 31 + 53 + 51 + 4
    latest = [(r["p"], r["i"]) for r in attribute_latest(pdf, idf, **inside, id_col="i").collect()]
    assert len(latest) <= 7 + 3
    assert {p: max((i for q, i in latest if q == p and i is not None), default=None) for p, _, _ in points} == {
        1: 30, 2: 101, 3: 49, 4: None, 5: None, 6: None, 7: None}


def test_first_per_key_with_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(500, 0, -1)] + [("cold", 3, "x"), ("cold", 2, "y"), (None, 1, "z")]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    first = {r["k"]: (r["o"], r["v"]) for r in first_per_key(df, ["k"], "o").collect()}
    last = {r["k"]: (r["o"], r["v"]) for r in first_per_key(df, ["k"], "o", descending=True).collect()}
    assert first == {"hot": (1, "v1"), "cold": (2, "y"), None: (1, "z")}
    assert last == {"hot": (500, "v500"), "cold": (3, "x"), None: (1, "z")}


def test_assign_keys_is_gapless_ordered_and_stable(spark):
    words = sorted({"".join(random.Random(i).choices("abcdefgh", k=5)) for i in range(400)})
    old = spark.createDataFrame([(w,) for w in words[::2]] + [(None,)], "k string")
    new = spark.createDataFrame([(w,) for w in words] + [(words[0],)], "k string")
    known = assign_keys(old, "k", "id", 1001, partitions=4)
    first = {r["k"]: r["id"] for r in known.collect()}
    assert sorted(first.values()) == list(range(1001, 1001 + len(words[::2])))
    assert [first[w] for w in words[::2]] == sorted(first.values())
    both = {r["k"]: (r["id"], r["is_new"]) for r in assign_keys(new, "k", "id", 1001, existing=known,
                                                                 partitions=4).collect()}
    assert all(both[w] == (first[w], False) for w in first)
    fresh = [w for w in words if w not in first]
    assert [both[w][0] for w in fresh] == list(range(1001 + len(first), 1001 + len(words)))
    again = {r["k"]: r["id"] for r in assign_keys(new, "k", "id", 1001, existing=known, partitions=3).collect()}
    assert again == {k: v[0] for k, v in both.items()}
