"""Searches and the conversation trie against brute force.  All texts, turns and vectors are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adoptcast.llm import prefix_trie, ranked_search, threshold_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _ranked(docs, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 25 + (25 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m)) for t in _terms(text))
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_chars", [1 << 19, 200])
def test_best_documents(spark, monkeypatch, block_chars):
    monkeypatch.setattr(ranked_search, "ITEM_LEAF", 2)
    monkeypatch.setattr(ranked_search, "DOC_LEAF", 4)
    monkeypatch.setattr(ranked_search, "BATCH_DOCS", 50)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "漢字", "ÀB"]
    text = lambda n: " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(rng.randint(1, 40))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)]
    docs += [(2000, None), (2001, ""), (2002, " \n,"), (2003, text(20000)), (None, docs[7][1] + " w59")]
    items = [(i, text(rng.randint(1, 15))) for i in range(12)] + [(20, None), (21, ""), (22, "unheard of"), (23, docs[7][1]), (None, "w3 W3")]
    doc_rows = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item long").repartition(3)
    item_rows = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, score long")
    found = ranked_search.best_documents(doc_rows, item_rows, k=6, block_chars=block_chars)
    assert sorted(map(tuple, found.collect()), key=str) == _ranked(docs, items, 6)


def test_best_documents_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    for docs, items in [(none, none), (none, some), (some, none)]:
        assert ranked_search.best_documents(docs, items).count() == 0


def test_scores_beyond_exact_doubles_stay_exact(spark):
    docs = [(1, "a b"), (2, "a c c"), (3, "a b b b"), (4, "d")]
    items = [(1, "b " * 6_000_000 + "c"), (2, "a")]
    found = ranked_search.best_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string"), k=2)
    assert sorted(map(tuple, found.collect()), key=str) == _ranked(docs, items, 2)


def _nearest(vectors, k):
    usable = [(row, i, [math.floor(64 * x) for x in v]) for row, (i, v) in enumerate(vectors)
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for row, i, q in usable:
        if i is not None and i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j is None, j or 0, r) for r, j, v in usable if r != row)
            out += [(i, n + 1, None if no else j, -s) for n, (s, no, j, _) in enumerate(scores[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("stretch", [1, 3000, 1e7])
def test_top_matches(spark, stretch):
    rng = random.Random(3)
    vectors = [(i, [rng.gauss(0, 0.2) * stretch for _ in range(6)]) for i in range(260)]
    vectors += [(1000 + i, vectors[40][1]) for i in range(50)] + [(40, vectors[41][1]), (None, vectors[40][1])]
    vectors += [(300, None), (301, [1.0, None]), (320, [float("nan")]), (340, [float("inf")] * 6), (360, []), (380, [1.5, -2.0])]
    rows = spark.createDataFrame([(*v, 0) for v in vectors], "vec_id long, embedding array<double>, query int").repartition(3)
    for lists, block in [(2, 4096), (3, 64)]:
        found = threshold_search.top_matches(rows, F.col("vec_id") % 20 == 0, k=5, lists=lists, block=block)
        assert sorted(map(tuple, found.collect()), key=str) == _nearest(vectors, 5)


def test_top_matches_when_blocks_lie_in_partitions_of_their_own(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(200)]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        found = threshold_search.top_matches(rows, F.col("vec_id") % 20 == 0, k=5, block=64).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(map(tuple, found), key=str) == _nearest(vectors, 5)


def test_top_matches_with_scores_near_and_beyond_64_bits(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.gauss(0, 1) * 1e7 for _ in range(6)]) for i in range(100)] + [(200, [-1e15] * 6), (201, [1e15] * 6)]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = threshold_search.top_matches(rows, F.col("vec_id") % 20 == 0, k=101).collect()
    largest = 2 ** 63 - 1
    scores = {(q, i): max(-largest, min(largest, s)) for q, _, i, s in _nearest(vectors, 101)}
    assert any(2 ** 61 < abs(s) < largest for s in scores.values()) and largest in map(abs, scores.values())
    assert {(r["query_id"], r["id"]): r["score"] for r in found} == scores


def test_top_matches_of_few_or_no_rows(spark):
    rows = spark.createDataFrame([(20, [1.0]), (3, [-2.0])], "vec_id long, embedding array<float>")
    ask = F.col("vec_id") % 20 == 0
    assert list(map(tuple, threshold_search.top_matches(rows, ask).collect())) == [(20, 1, 3, -8192)]
    assert threshold_search.top_matches(rows.limit(0), ask).count() == 0


def _trie(conversations):
    """Nodes by the definition of each column; ``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for p, inside in members.items():
        below = [q for q in members if q[:len(p)] == p]
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(p))
        out.append((min(inside), len(p), min(members[p[:-1]]) if p else None, len(inside),
                    sum(len(q) == len(p) + 1 for q in below),
                    sum(not any(len(r) == len(q) + 1 and r[:len(q)] == q for r in below) for q in below),
                    sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("segment, batch", [(64, 200_000), (3, 40)])
def test_prefix_nodes(spark, monkeypatch, segment, batch):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "BATCH_TURNS", batch)
    monkeypatch.setattr(prefix_trie, "ENDS_BITS", 3)
    rng = random.Random(11)
    chats = {c: [(rng.choice(["user", "bot"]), rng.choice(["é", "yes", ""])) for _ in range(rng.choice([0, 1, 2, 5, 9, 17]))]
             for c in range(-3, 90)}
    chats[100] = [("user", "long")] * 70
    chats[101] = chats[100][:40] + [("bot", "other")] * 20
    rows = [(c, None if n == 0 else n, r, t or None) for c, turns in chats.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, 0) for r in rows + [(None, 1, "user", "lost")]],
                                  "conv_id long, turn int, role string, text string, position int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in chats], "conv long")
    nodes = prefix_trie.prefix_nodes(prefix_trie.numbered_turns(table), ids)
    assert sorted(map(tuple, nodes.collect()), key=str) == _trie(chats)


def test_prefix_nodes_of_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_nodes(prefix_trie.numbered_turns(none)).count() == 0
