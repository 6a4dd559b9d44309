"""The text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelhouse.llm import (decontaminate, graph, jaccard_join, line_dedup, pieces, privacy, quality_rules, token_archive,
                           toxicity, url_filter, warc)

SCHEMA = "doc_id long, text string, key string, n long, quality string, n_chars int"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "is"]) if rng.random() < 0.4 else f"w{chr(97 + rng.randrange(26))}{rng.randrange(vocabulary)}" for _ in range(n))


def rows_of(texts) -> list[tuple]:
    return [(i, t, "k", 1, "q", len(t or "")) for i, t in texts]


@pytest.fixture(scope="module")
def odd(spark):
    """Ties, repeated rows, null and empty texts, null ids, a very long text, and columns named like internal ones."""
    base = prose(1, 120)
    near = " ".join(["changed", *base.split()[1:]])
    shared = "This very line stands in many documents"
    texts = [(1, base), (2, base), (3, near), (4, None), (5, ""), (6, " \n\t "), (7, "three words here"), (8, "Three WORDS here"),
             (9, prose(2, 60) + "\n" + shared), (10, f"  {shared.upper()}\t\n" + prose(3, 60)), (11, shared + "\n" + prose(4, 60) + "\n" + shared),
             (12, prose(5, 20_000)), (12, prose(5, 20_000)), (None, base), (13, "the cat sat " * 40)]
    return spark.createDataFrame(rows_of(texts), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(odd, empty):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        n = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    got = quality_rules.judge(odd).collect()
    assert len(got) == odd.count()
    for r in got:
        q = r["quality"]
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"]) == counts(r["text"])
        assert q["base_failed"] == (q["n_words"] < 50 or q["n_repeat_words"] * 2 > q["n_words"])
    kept = {r["doc_id"] for r in got if r["quality"]["kept"]}
    assert {1, 12} <= kept and not kept & {4, 5, 6, 7, 13}
    assert quality_rules.judge(empty).count() == 0


def test_stop_words_in_capitals_and_other_languages(spark):
    foreign = " ".join(f"sana{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(1, prose(1, 80).upper(), "en"), (2, foreign, "fi"), (3, foreign, "en-GB"), (4, foreign, None), (5, foreign + " #" * 30, "fi")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    broken = {r["doc_id"]: r["quality"]["broken_rules"] for r in quality_rules.judge(docs).collect()}
    assert broken == {1: [], 2: [], 3: ["stop_words"], 4: ["stop_words"], 5: ["symbols"]}
    assert {r["doc_id"] for r in quality_rules.keep_good(docs).collect()} == {1, 2}


def test_shared_lines_stay_in_the_last_document(odd, empty):
    texts = {r["doc_id"]: r["text"] for r in odd.where("doc_id is not null").collect()}
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).encode().lower().decode()
    holders = defaultdict(list)  # rows count, as documented
    for r in odd.where("doc_id is not null").collect():
        for k in {key(x) for x in (r["text"] or "").split("\n")}:
            if len(k) >= 20:
                holders[k].append(r["doc_id"])
    drop = {(k, d) for k, ds in holders.items() if len(ds) > 2 for d in ds if d != max(ds)}
    for r in line_dedup.remove_shared_lines(odd).collect():
        if r["doc_id"] is not None:
            lines = (texts[r["doc_id"]] or "").split("\n")
            kept = [x for x in lines if (key(x), r["doc_id"]) not in drop]
            assert r["text"] == "\n".join(kept) and tuple(r["lines"]) == (len(lines), len(lines) - len(kept))
    assert line_dedup.remove_shared_lines(empty).count() == 0


def test_bitmaps_never_bound_an_overlap_too_low():
    rng = np.random.default_rng(5)
    for _ in range(300):
        pool = rng.integers(-2**63, 2**63, 400)
        a, b = (np.unique(rng.choice(pool, rng.integers(1, 400))) for _ in range(2))
        shared = len(np.intersect1d(a, b))
        bound = jaccard_join.most_overlap(len(a), jaccard_join.set_bitmap(a), len(b), jaccard_join.set_bitmap(b))
        assert shared <= bound <= min(len(a), len(b))
    x, y = np.arange(100), np.arange(100, 200)
    assert jaccard_join.most_overlap(100, jaccard_join.set_bitmap(x), 100, jaccard_join.set_bitmap(y)) == 0


def test_bitmaps_of_many_pairs_give_the_same_bounds():
    rng = np.random.default_rng(6)
    pool = rng.integers(-2**63, 2**63, 300)
    sets = [np.unique(rng.choice(pool, size)) for size in rng.integers(1, 900, 60)]
    n, bitmaps = np.array([len(s) for s in sets]), np.array([jaccard_join.set_bitmap(s) for s in sets], object)
    x, y = np.triu_indices(len(sets), 1)
    bounds = [jaccard_join.most_overlap(n[i], bitmaps[i], n[j], bitmaps[j]) >= jaccard_join.least_overlap(n[i], n[j], 50) for i, j in zip(x, y)]
    assert jaccard_join.with_room(x, y, n, bitmaps, 50, most_bytes=1000).tolist() == bounds and len(set(bounds)) == 2


def test_almost_similar_texts_do_not_leave_all_their_pairs(spark):
    shared = [f"shared{i}" for i in range(55)]
    texts = [" ".join([f"own{d}x{i}" for i in range(10)] + shared) for d in range(200)]  # any two are 72 % similar
    texts.append(texts[0] + " more")
    sets = jaccard_join.index_sets(spark.createDataFrame(rows_of(enumerate(texts)), SCHEMA), 5, 80)
    lists = sets.select("doc_id", "n", F.posexplode("first").alias("at", "shingle"), F.col("doc_id").alias("component"),
                        F.struct(F.lit(0).cast("long").alias("doc_id"), "n").alias("leader"))
    assert jaccard_join.pairs_in_lists(lists, sets, 80).count() < 10 * len(texts)
    assert (0, 200) in {tuple(r) for r in jaccard_join.cross_pairs(lists, sets, 80).collect()}


def test_similar_documents_equal_all_pairs(spark, odd, empty):
    rng, texts = random.Random(3), []
    for group in range(12):
        words = prose(100 + group, rng.choice([5, 8, 40, 150])).split()
        for _ in range(rng.randrange(1, 9)):  # chains of ever more changed copies
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
    df = odd.where("doc_id is null or doc_id <> 12").union(spark.createDataFrame(rows_of(enumerate(texts, 100)), SCHEMA))
    sets = {r["doc_id"]: set(jaccard_join.shingle_set(r["text"], 5).tolist()) for r in df.collect() if r["doc_id"] is not None}
    label = {d: d for d in sets}
    for _ in sets:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
        if not changed:
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(df).collect()}
    assert got == {d: (len(s), label[d]) for d, s in sets.items()}
    assert jaccard_join.similar_documents(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 200), (7, 7)]
    got = dict(map(tuple, graph.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 300: 200}


def test_benchmark_items_are_found_in_long_documents(spark, odd, empty):
    items = [(1, prose(50, 40)), (2, prose(51, 30)), (3, None), (4, "too short"), (None, "x")]
    leak = prose(52, 3000) + "\n" + items[0][1].upper() + ". " + prose(53, 3000)
    most = " ".join(items[1][1].split()[:27])  # 23 of 26 shingles
    docs = odd.union(spark.createDataFrame(rows_of([(500, leak), (501, most), (502, items[1][1][:60])]), SCHEMA))
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, tests).collect()} == {(500, 1), (501, 2)}
    assert decontaminate.remove_contaminated(docs, tests).count() == docs.count() - 2
    assert decontaminate.find_items(empty, tests).count() == decontaminate.find_items(docs, tests.limit(0)).count() == 0


def test_short_benchmark_items_are_found_inside_documents(spark, odd):
    items = spark.createDataFrame([(1, "Zebra!"), (2, "two zebras"), (3, "who has four stripes"), (4, "stripes four has"), (5, prose(50, 40))], "item_id long, text string")
    texts = ["a zebra, " + prose(60, 90), prose(61, 90) + " Two\nZEBRAS " + prose(62, 9), "so who has four stripes?", "two", "zebra"]
    docs = odd.union(spark.createDataFrame(rows_of(enumerate(texts, 600)), SCHEMA))
    got = {(r["doc_id"], r["item_id"], r["containment"]) for r in decontaminate.find_items(docs, items).collect()}
    assert got == {(600, 1, 1.0), (601, 2, 1.0), (602, 3, 1.0), (604, 1, 1.0)}


def test_private_spans(spark, odd, empty):
    # Addresses and numbers are made up.
    texts = ["write to a.b@mail.example.com_x@y.org, or +1 (555) 010-0199.", "4111 1111 1111 1111 and 4111-1111-1111-1112, 1.2.3.4.5 256.1.1.1 000.1.02.3",
             "é 10.0.0.1", "@ + . a@b", *[f"the {w} moonbase line of zoe@example.org {w}" for w in ("quick", "brown", "foxes", "jumped")]]
    df = odd.union(spark.createDataFrame(rows_of(enumerate(texts, 700)), SCHEMA))
    got = {r["doc_id"]: r for r in privacy.sanitised(privacy.protect(df)).select("*", privacy.spelled(F.col("private.spans")).alias("all")).collect()}
    assert got[700]["all"] == "email:9:29,email:29:37,phone:42:59"
    assert got[701]["all"] == "card:0:19,ip:45:52,ip:65:75"
    assert got[702]["text"] == "é [IP]" and got[703]["all"] == ""
    assert got[704]["text"].startswith("the quick [REMOVED]") and "[EMAIL] quick" in got[704]["text"]
    assert "moonbase" not in got[704]["text"] and privacy.protect(empty).count() == 0


def test_words_far_from_an_entity_reveal_it(spark, odd):
    # Names and addresses are made up.
    texts = [f"Moonbase {prose(i, 60)} zoe@lighthouse.example {prose(i + 50, 60)} the MOONBASE" for i in range(4)]
    texts += ["a moonbase, and moonbases", "this lighthouse is no address", *[prose(i, 30) for i in range(100, 140)]]
    df = odd.union(spark.createDataFrame(rows_of(enumerate(texts, 800)), SCHEMA))
    got = {r["doc_id"]: r["text"] for r in privacy.sanitised(privacy.protect(df)).collect()}
    for i in range(4):
        assert got[800 + i] == f"[REMOVED] {prose(i, 60)} [EMAIL] {prose(i + 50, 60)} the [REMOVED]"
    assert got[804] == "a [REMOVED], and moonbases" and got[805] == texts[5]


def test_web_archive_round_trip(spark, tmp_path):
    trap = "x WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n tail"
    pages = [(3, "http://a/1", "same é"), (1, "http://a/2", "same é"), (2, None, "same é"), (4, "u\r\nv", None), (5, "", ""), (6, "z", trap), (7, "z", "é" * 50_000), (8, "z", trap)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), str(tmp_path / "w"))
    got = {int(r["record_id"][10:-1]): r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    first = {3: 1, 2: 1, 5: 4, 8: 6}
    assert len(got) == len(pages)
    for i, _, html in pages:
        body = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(body), warc.payload_digest(body))
        assert got[i]["refers_to"] == (f"<urn:page:{first[i]}>" if i in first else None)
        assert i in first or bytes(got[i]["payload"]) == body


def test_every_record_is_dated(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "x"), (2, "http://b", "x"), (3, None, None)], "page_id long, url string, html string")
    noon = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    warc.write_warc(pages, str(tmp_path / "w"), captured_at=noon)
    text = "".join(p.read_bytes().decode() for p in (tmp_path / "w").glob("part-*"))
    assert text.count("WARC/1.1\r\n") == text.count("\r\nWARC-Date: 2025-03-01T10:00:00Z\r\n") == 3


def test_web_archive_keeps_doubled_version_lines(spark, tmp_path):
    line = "WARC/1.1\r\n"
    bodies = [line * 2, f"a {line * 3} b", line, "plain", f"{line * 2}WARC-Type: response\r\nContent-Length: 1\r\n\r\nx", "x" * 300 + line * 40, "last"]
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, html string").withColumn("url", F.lit("u"))
    warc.write_warc(pages.coalesce(1), str(tmp_path / "w"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split_bytes in (before, "97b"):  # also with splits that start inside the doubled lines
            spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
            got = {int(r["record_id"][10:-1]): bytes(r["payload"]).decode() for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
            assert got == dict(enumerate(bodies))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_url_rules_and_model(spark):
    urls = ["http://WWW.Example.com/en/1", "https://x.example.com/en/", "http://example.com/en", "http://a.net/es/?q", "http://anet/es/", None, "no host", "http://b.net/de/#x", "http://com"]
    got = [r["judged"] for r in url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string")).collect()]
    assert [g["rule"] for g in got] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, None, None]
    assert (got[0]["host"], got[0]["path"], got[0]["verdict"]) == ("www.example.com", "/en/1", "allow") and (got[5]["host"], got[5]["path"]) == ("", "")
    labelled = [(f"http://{w}{i}.org/p", w == "casino") for i in range(60) for w in ("casino", "museum")]
    test = spark.createDataFrame([(f"http://{w}{i}.org/p",) for i in range(90, 99) for w in ("casino", "museum")], "url string")
    judged = url_filter.judge(test, labelled=spark.createDataFrame(labelled, "url string, blocked boolean")).collect()
    assert all((r["judged"]["verdict"] == "block") == ("casino" in r["url"]) for r in judged)


def test_toxicity_on_unseen_texts_and_exact_neighbours(spark, odd):
    rng = random.Random(8)
    docs = [(i, prose(i, 60) + (" " + rng.choice(["nastyword", "uglyword"]) if i % 4 == 0 else "")) for i in range(1000, 1240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in docs[:160]] + [(None, 1), (1000, None)], "doc_id long, label int")
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score_texts(odd.union(spark.createDataFrame(rows_of(docs), SCHEMA)), labels).collect()}
    assert all((scored[i]["score"] >= 0.5) == (i % 4 == 0) for i, _ in docs) and all(0 <= s["score"] <= 1 for s in scored.values())
    words = [f"word{chr(97 + i)}" for i in range(20)]
    examples = [(i, " ".join(rng.choices(words, k=6)), i % 2) for i in range(700)]
    index = toxicity.ExampleIndex({w: 1 + i / 7 for i, w in enumerate(words)}, examples, neighbours=9, block=32)
    vectors = {d: index.vector(t) for d, t, _ in examples}
    for _ in range(20):
        q = index.vector(" ".join(rng.choices(words, k=5)))
        exact = sorted((sum(w * v.get(c, 0) for c, w in q.items()) for v in vectors.values()), reverse=True)[:9]
        assert np.allclose([c for c, _ in index.nearest(q)], exact)


def test_pieces_equal_the_library(spark, odd):
    model = pieces.read_model()
    encoder = pieces.PieceEncoder(model)
    texts = [r["text"] for r in odd.collect()] + ["aaaa aaaaaaaaa", "  two   blanks ", "naïve 🙂 \x00 ﬁ <s> ▁ x", "über\nstraße\t" * 9, "internationalisation of THE tokenisation"]
    assert [list(x) for x in encoder.encode(texts)] == [encoder.processor.encode(t) if t else [] for t in texts]
    back = pieces.decode_texts(pieces.encode_texts(odd, model), model).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in back)


def test_a_full_word_table_keeps_the_latest_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = token_archive.WordTokenizer(f.read(), max_words=4)
    learned, learn = [], tokenizer._learn
    tokenizer._learn = lambda words: (learned.append(words), learn(words))
    texts = [["one two three four five"], ["zero four five six,", "one \n two", " four", "", "a  b", "<|endoftext|> five"], ["zero five six, four"]]
    for batch in texts:
        assert tokenizer.encode(batch) == [np.array(tokenizer.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in batch]
    assert "six," in learned[1] and not {"four", "five"} & {*learned[1]} and learned[2] == []


def test_token_archive_round_trip(spark, odd, empty, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    more = spark.createDataFrame(rows_of([(-5, "a  b \n c "), (900, " x"), (901, "end "), (902, "one <|endoftext|> two")]), SCHEMA)
    token_archive.write_archive(odd.union(more), definition, str(tmp_path / "a"), block_ids=5_000)
    got = sorted(token_archive.read_archive(spark, str(tmp_path / "a")).collect(), key=lambda r: r["start"])
    want = sorted(odd.union(more).collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    at = 0
    for g, w in zip(got, want, strict=True):
        ids = [*tokenizer.encode(w["text"] or "", add_special_tokens=False).ids, 0]
        assert (g["doc_id"], g["start"], g["n_tokens"]) == (w["doc_id"], at, len(ids))
        assert zlib.crc32(bytes(g["ids"])) == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    ids = np.array(random.Random(1).choices(range(6), k=20_000), np.int32)
    packed = token_archive.compress(ids)
    assert len(packed.symbols) < len(ids) * 0.6 and (packed.ids(777, 9_999) == ids[777:9_999]).all() and (packed.ids() == ids).all()


def test_token_pairs_are_replaced_until_none_is_frequent():
    rng = random.Random(2)
    for ids in (rng.choices(range(6), k=20_000), [*range(64)] * 100, [7] * 5_001, [1, 2, 2] * 900 + [3], [5], []):
        packed = token_archive.compress(np.array(ids, np.int32))
        left = Counter(zip(packed.symbols.tolist(), packed.symbols[1:].tolist()))
        assert all(n < 4 for (a, b), n in left.items() if a != b) and packed.ids().tolist() == ids


def test_pipeline_stages(spark, odd, empty, tmp_path):
    docs = odd.union(spark.createDataFrame(rows_of([(800, prose(60, 300) + " " + prose(61, 40))]), SCHEMA))
    spark.createDataFrame([(1, prose(61, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in out}
    assert {1, 9, 10, 11, 12} <= ids and not ids & {2, 3, 4, 5, 13, 800} and all(len(r["piece_ids"]) for r in out)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_columns_named_like_internal_ones_pass_through(odd):
    names = ["row", "base", "spans", "forms", "text_key", "given_0", "_id", "_drop", "_kept"]
    table = odd.withColumns({c: F.lit(c) for c in names})
    for out in (privacy.sanitised(privacy.protect(table)), line_dedup.remove_shared_lines(table)):
        assert out.count() == odd.count() and set(out.select(*names).distinct().first()) == set(names)
