"""The corpus pipeline on a small folder of tables.  All texts are made up for the test; "vexing" stands for toxic words."""

import random

import numpy as np

import corpus_pipeline
from adoptcast.llm import packing, sentence_spans, similarity_join
from adoptcast.session import run_folder


def _text(rng, n=80):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(n))


def test_all_stages(spark):
    rng = random.Random(2)
    clean = {i: _text(rng) for i in range(60)}
    toxic = {100 + i: _text(rng, 30) + " vexing blighter " * 5 + _text(rng, 30) for i in range(60)}
    item = _text(rng, 30)
    docs = [*clean.items(), *toxic.items(), (200, clean[3].replace(" ", "\n")), (201, clean[4] + " more"), (None, clean[5] + " more"),
            (202, _text(rng) + " " + item + " " + _text(rng)), (203, "short item"), (204, clean[6][:200] + " short item " + _text(rng)),
            (205, None), (206, "")]
    folder = run_folder(spark, "test_pipeline_tables")
    spark.createDataFrame([(i, t, "en", "web", 0) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 100)) for i in (*clean, *toxic) if i % 3], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "Short item")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {p.doc_id for p in pieces}
    # One row of each pair of copies stays, whichever; null and empty texts are copies of each other.
    assert kept - {3, 4, 5, 200, 201, None, 205, 206} == {*clean, 204} - {3, 4, 5}
    assert len(kept & {3, 200}) == len(kept & {4, 201}) == len(kept & {5, None}) == len(kept & {205, 206}) == 1
    encoder = packing.text_encoder(packing.read_ranks())
    whole = {i: packing.encode(encoder, t or "") + b"\0" * 4 for i, t in docs}
    for i in kept:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == whole[i]


def test_near_copies_are_dropped_by_row(spark):
    rng = random.Random(4)
    text = _text(rng)
    rows = [(1, text), (1, _text(rng)), (None, text + " x"), (None, _text(rng)), (2, None)]
    left = similarity_join.drop_similar(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], rows[1], rows[3], rows[4]], key=str)


def test_passages_with_text_ids_and_colliding_hashes(spark, monkeypatch):
    rng = random.Random(6)
    shared = _text(rng, 60)
    rows = [("b", _text(rng) + ". " + shared + ". " + _text(rng)), ("a", _text(rng) + ". " + shared + ". " + _text(rng)), (None, _text(rng))]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    left = {r.id: r for r in sentence_spans.remove_repeated(docs).collect()}
    assert left["a"].text == rows[1][1] and left["b"].n_removed > 0 and shared not in left["b"].text and left[None].text == rows[2][1]
    # With one hash for all spans, the check alone keeps different ones apart.
    real = sentence_spans.spans
    monkeypatch.setattr(sentence_spans, "spans", lambda *a: (*real(*a)[:3], np.zeros_like(real(*a)[3]), real(*a)[4]))
    again = {r.id: r.text for r in sentence_spans.remove_repeated(docs).collect()}
    assert again == {i: r.text for i, r in left.items()}
    assert sentence_spans.remove_repeated(docs.limit(0)).count() == 0
