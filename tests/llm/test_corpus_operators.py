"""Corpus operators against brute force on small rows.  All texts here are made up for the tests."""

import hashlib
import os
import re

import numpy as np
import pytest

from adoptcast.llm import (chat_format, decontamination, exact_dedup, packing, sentence_spans, similarity_join,
                           suffix_dedup, toxicity, url_rules)

LONG = " ".join(f"word{i % 97} of{i % 13}" for i in range(400))
PASSAGE = ". ".join(" ".join(f"p{i}x{j}" for j in range(9)) for i in range(7)) + ". "
ROWS = [(1, "a  b\tc"), (2, "a b c"), (3, None), (4, ""), (5, LONG), (6, LONG + " end"), (7, LONG), (7, LONG),
        (8, "Before it. " + PASSAGE + "After it."), (9, "Else here. " + PASSAGE + "More there."), (None, "a b c"),
        (10, "For " * 200), (11, "é漢字 ünï. " * 30)]


@pytest.fixture(scope="module")
def docs(spark):
    clash = [(i, t, 1, "x", "y") for i, t in ROWS]
    return spark.createDataFrame(clash, "doc_id long, text string, row_number int, score string, contamination string")


def test_exact_copies(docs):
    out = exact_dedup.group_copies(docs, ways=2).collect()
    groups = {}
    for i, t in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    assert len(out) == len(ROWS) and sum(r.kept for r in out) == len(groups)
    by_digest = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    for r in out:
        ids = by_digest[r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(ids), min(i for i in ids if i is not None))
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_contamination_hits_cuts_and_passes(spark, docs):
    bench = spark.createDataFrame([("q1", PASSAGE[:70]), ("q2", "B c"), ("q3", None), ("q4", ""), (None, "end")],
                                  "item_id string, text string")
    once = decontamination.find_contamination(docs, bench, result="found")
    twice = decontamination.find_contamination(docs, bench, result="found", windows_per_pass=2)
    key = lambda df: sorted(str((r.doc_id, r.found)) for r in df.collect())
    assert key(once) == key(twice)
    found = {r.doc_id: r.found for r in once.collect()}
    assert [(x["first"], x["last"]) for x in found[1].runs] == [(1, 2)] and list(found[1]["items"]) == ["q2"]
    assert list(found[8]["items"]) == ["q1"] and not found[3].runs and found[6].runs and not found[6]["items"]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {3, 4, 5, 7, 10, 11}
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, bench).collect()}
    assert cut[2] == "a " and cut[3] is None and cut[5] == LONG
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == len(ROWS)


def test_similar_documents(docs):
    assert similarity_join.choose_bands(0.8) == (18, 5)
    out = {(r.id, r.group_id, r.partners) for r in similarity_join.similar_documents(docs, block_bytes=4000).collect()}
    assert {(5, 5, 3), (6, 5, 3), (7, 5, 3), (3, 3, 0), (4, 4, 0), (10, 10, 0), (1, 1, 2), (2, 1, 2)} <= out
    assert similarity_join.similar_documents(docs.limit(0)).count() == 0


def test_similar_pairs_found_of_all_that_brute_force_finds(spark):
    draw = np.random.default_rng(3)
    texts = []
    for _ in range(60):  # each text with copies in which more and more words are changed
        words = [f"w{x}" for x in draw.integers(0, 5000, 300)]
        for changes in (0, 1, 3, 5, 6, 7, 8):
            copy = list(words)
            for at in draw.integers(0, 300, changes):
                copy[at] = f"new{draw.integers(0, 10**9)}"
            texts.append(" ".join(copy))
    grams = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    similar = [sum(len(a & b) >= 0.8 * len(a | b) for b in grams) - 1 for a in grams]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for options in ({}, {"block_bytes": 4000}):
        found = {r.id: r.partners for r in similarity_join.similar_documents(rows, **options).collect()}
        assert all(found[i] <= n for i, n in enumerate(similar))
        assert sum(found.values()) >= 0.99 * sum(similar) > 0


def test_repeated_sentences_go_but_the_first(docs):
    out = {r.id: r for r in sentence_spans.remove_repeated(docs).collect()}
    assert out[8].text == ROWS[8][1] and out[8].n_removed == 0
    assert out[9].text == "Else here. More there." and out[9].n_removed == 7
    assert out[3].text is None and out[4].text == ""


def test_repeated_passages_go_wherever_they_start(spark):
    draw = np.random.default_rng(5)
    plain = lambda n: " ".join(f"w{x}" for x in draw.integers(0, 10**9, n))
    han = lambda n: "".join(map(chr, draw.integers(0x4E00, 0x9000, n)))
    rows, shared = [], {}
    for k in range(0, 80, 2):  # one long sentence without commas; one that begins and ends inside others; one without spaces
        make, gap = (plain, " ") if k % 4 else (han, "")
        inner = make(25) + (". " if make is plain else "。") + make(26) if k % 8 > 3 else make(51)
        shared[k + 1] = inner
        rows += [(k, make(9) + gap + inner + gap + make(8)), (k + 1, make(14) + gap + inner + gap + make(5))]
    rows.append((100, "For " * 200))
    out = {r.id: r for r in sentence_spans.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows[:-1]:
        assert out[k].n_removed > 0 if k in shared else out[k].text == text
        if k in shared:
            start = text.index(shared[k])
            assert out[k].text.startswith(text[:start]) and out[k].text.endswith(text[start + len(shared[k]):])
    assert 20 <= len(out[100].text.split()) <= 30  # the first occurrence stays whole


@pytest.mark.parametrize("shard_bytes", [suffix_dedup.SHARD_BYTES, 900, 0])
def test_repeated_bytes_match_brute_force(docs, shard_bytes):
    texts = [(t or "").encode() for _, t in ROWS]
    seen = {}
    for t in texts:
        for k in range(len(t) - 98):
            seen[t[k:k + 99]] = seen.get(t[k:k + 99], 0) + 1
    want = []
    for (i, _), t in zip(ROWS, texts):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 98):
            if seen.get(t[k:k + 99], 0) > 1:
                gone[k:k + 99] = True
        want.append((str(i), bytes(b for b, g in zip(t, gone) if not g)))
    got = suffix_dedup.remove_repeated_bytes(docs, length=99, shard_bytes=shard_bytes).collect()
    assert sorted((str(r.id), bytes(r.kept)) for r in got) == sorted(want)


def test_suffix_arrays_and_common_prefixes():
    draw = np.random.default_rng(3)
    for size, symbols in ((1, 1), (40, 1), (60, 2), (200, 4), (300, 900)):
        s = np.append(draw.integers(1, symbols + 1, size), 0)
        order = suffix_dedup.suffix_array(s)
        assert order.tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())
        shared = suffix_dedup.common_prefixes(s, order)
        for a, b in zip(order, order[1:]):
            n = next(k for k in range(len(s)) if s[a + k] != s[b + k])
            assert shared[b] == n


def test_packing_keeps_every_token_once(docs):
    ranks = packing.read_ranks()
    encoder = packing.text_encoder(ranks)
    pieces = packing.pack_documents(docs.where("doc_id != 7"), ranks, window=128, buffer=4).collect()
    for i, t in ROWS:
        if i not in (7, None):
            own = sorted((p for p in pieces if p.id == i), key=lambda p: p.start)
            assert b"".join(bytes(p.ids) for p in own) == packing.encode(encoder, t or "") + b"\0" * 4
    lengths = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths.get(p.sequence_id, 0)
        lengths[p.sequence_id] = p.offset + len(p.ids) // 4
    assert max(lengths.values()) == 128
    assert packing.pack_documents(docs.limit(0), ranks).count() == 0


def test_chat_text_reads_back_and_checks_turns(spark):
    # Made-up turns with control strings inside their texts.
    odd = "\\### x: </turn>\n <\\/turn> ### "
    rows = [(1, 1, "assistant", odd), (1, 0, "user", odd), (2, 0, "assistant", None), (3, 0, None, "t"), (3, 1, "a: b", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat_format.format_conversations(turns)
    got = {r.conv_id: r for r in done.select("*", chat_format.read_turns(done.formatted).alias("turns")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", odd), ("assistant", odd)]
    assert [tuple(t) for t in got[3].turns] == [("", "t"), ("a: b", "")]
    assert [got[i].final_state for i in (1, 2, 3)] == ["answered", "invalid", "invalid"]


def test_url_rules(spark):
    urls = ["http://www.Example.com/en/x", "http://shop.example.com/en/", "http://example.com/EN/", "http://a.net/fr/?q",
            "http://notexample.org/login?x", "http://com", None, "example.com/en/"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [(r.judged.rule, r.judged.verdict) for r in url_rules.filter_urls(
        pages, url_rules.SITE_RULES + url_rules.GENERAL_RULES).collect()]
    assert got == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/fr/", "block"),
                   (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_disguised_words_are_restored_and_scored(spark):
    plain = ["the idiot ran home", "a nice day at home", "the moron sat there", "good trees grow there"] * 60
    rows = [(i, t, int("idiot" in t or "moron" in t)) for i, t in enumerate(plain)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(known, known)
    asked = spark.createDataFrame([(1, "that 1d10t"), (2, "m o r o n here"), (3, "idiiiiot"), (4, "nice trees"), (5, None), (6, "")],
                                  "doc_id long, text string")
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score_texts(asked, model).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_letter_counts_are_exact_in_any_script(spark):
    texts = ["Да, да! Ещё", "ab1abc", None, "", "漢字 ß"]
    codes, n = toxicity.count_letters(spark.createDataFrame([(t,) for t in texts], "text string"))
    want = {}
    for word in re.findall(r"[^\W\d_]+", " ".join(filter(None, texts)).lower()):
        letters = [0, 0, *(min(ord(c), toxicity.OTHER) for c in word), 0]
        for a, b, c in zip(letters, letters[1:], letters[2:]):
            want[toxicity._code(a, b, c)] = want.get(toxicity._code(a, b, c), 0) + 1
    assert dict(zip(codes.tolist(), n.tolist())) == want
    model = toxicity.LetterModel((codes, n))
    assert model.cost(0, ord("д"), ord("а")) < model.cost(0, ord("д"), ord("о"))


def test_held_out_accuracy(spark, data_root):
    scores = toxicity.toxicity_scores(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    asked = scores.where("held_out").join(labels, "doc_id")
    assert asked.where("predicted = toxic").count() >= 0.9 * asked.count()


@pytest.mark.parametrize("text", [
    " " * 2_000_000, "a" + " " * 1_000_000 + "b  c", "x " + "\n\t " * 500_000 + " ", " " * 150_000 + "\x1c" + "　" * 150_000 + "!",
    "é" * 300_000, "it's 3.14  <|endoftext|> ünï 漢字\n\n  end ", "7" * 300_000, "?" * 300_000, ""],
    ids=["spaces", "between", "mixed", "unicode", "letters", "special", "digits", "signs", "empty"])
def test_token_ids_equal_those_of_the_vocabulary_file(text):
    import tokenizers

    ids = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(
        text, add_special_tokens=False).ids
    found = np.frombuffer(packing.encode(packing.text_encoder(packing.read_ranks()), text), "<u4")
    assert found.tolist() == ids


def test_unfilled_windows_are_cut_to_powers_of_two():
    cut = packing.cut_to_powers([(0, 5, 300), (1, 0, 1), (2, 7, 399)])
    assert [sum(n for *_, n in s) for s in cut] == [512, 128, 32, 16, 8, 4]
    assert [(i, p) for s in cut for i, start, n in s for p in range(start, start + n)] == [
        (i, p) for i, start, n in [(0, 5, 300), (1, 0, 1), (2, 7, 399)] for p in range(start, start + n)]
