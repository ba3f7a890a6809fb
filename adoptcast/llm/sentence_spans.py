"""Removal of repeated passages by sliding spans of sentences.

Sentences are cut at commas and the like, and long pieces further at words whose hashes are the smallest around
them.  Such cuts depend on nearby words only, so the pieces of a passage line up wherever it starts.  A span is a
run of several consecutive pieces, just long enough to hold a minimum of words.  Every span that starts or ends at
any piece is hashed; pieces that lie in a repeated span go, except in the span's first occurrence.  Spans are counted by
a 64-bit hash and count as equal only where a second, independent one agrees.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptcast.llm import common
from adoptcast.session import materialize

SPAN_PIECES = 2
SPAN_WORDS = 20
# One of so many consecutive words starts a piece.  Any shared passage of SPAN_WORDS + 3 * CUT_WINDOW words or more then
# holds a whole span, whatever surrounds it.
CUT_WINDOW = 10
SLICE_BYTES = 1 << 20  # texts cut at once

# Scripts without spaces between words (Thai to Myanmar, Khmer, Chinese, Japanese, Yi): each character is a word.
_UNSPACED = [(0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xA4CF), (0xF900, 0xFAFF), (0xFE30, 0xFE4F), (0xFF00, 0xFFEF),
             (0x20000, 0x3FFFF)]
_LETTER, _ALONE, _SPACE, _STOP, _PAUSE, _WIDE_STOP, _WIDE_PAUSE = (1 << k for k in range(7))
_BASE = 0x9E3779B97F4A7C15
_CHECK_BASE = 0xD6E8FEB86659FD93


def _character_kinds() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, _LETTER, np.uint8)
    kinds[:128] = [_LETTER if chr(c).isalnum() else 0 for c in range(128)]
    for first, last in _UNSPACED:
        kinds[first:last + 1] = _ALONE
    kinds[[c for c in range(0x3001) if chr(c).isspace()]] = _SPACE
    for signs, kind in ((".!?…", _STOP), (",;:", _PAUSE), ("。！？", _WIDE_STOP), ("，、；：", _WIDE_PAUSE)):
        kinds[list(map(ord, signs))] |= kind
    return kinds


_KINDS = _character_kinds()


class Pieces(NamedTuple):
    """Pieces of several texts in order; each holds a word at least.  ``words`` has one entry more than there are pieces."""

    text: np.ndarray  # number of the text
    start: np.ndarray  # place in its text; a piece ends where the next one starts
    sentence: np.ndarray  # number of the sentence, counted through all texts
    words: np.ndarray  # number of the first word, counted through all texts
    hashes: np.ndarray  # of all words
    checks: np.ndarray | None = None  # of all words, independent of the hashes, where asked for


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _inner_cuts(hashes: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """The words with the smallest hash of any ``CUT_WINDOW`` consecutive ones of a piece, its first word left out."""
    if len(hashes) <= CUT_WINDOW:
        return np.zeros(0, np.int64)
    # The place is part of the key, so the last of equal words counts.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), 0, -1).astype(np.uint64)
    width = 1
    while width < CUT_WINDOW:
        step = min(width, CUT_WINDOW - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    whole = piece[:-CUT_WINDOW] == piece[CUT_WINDOW:]
    return len(hashes) - np.unique(least[1:][whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def pieces(texts: list[str | None], checked: bool = False) -> Pieces:
    """Cut texts after sentences, after commas and the like, and where the words say so."""
    begins = np.cumsum([0, *(len(t or "") + 1 for t in texts)])
    chars = np.frombuffer("".join(f"{t or ''}\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KINDS[chars]
    letter, space = (kinds & _LETTER) > 0, (kinds & _SPACE) > 0
    heads = letter.copy()
    heads[1:] &= ~letter[:-1]
    heads |= (kinds & _ALONE) > 0
    starts = np.flatnonzero(heads)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Pieces(none, none, none, np.zeros(1, np.int64), none.astype(np.uint64), none.astype(np.uint64) if checked else None)

    # A word's hash sums those of its characters, each with its place in the word.
    inside = np.flatnonzero(letter | heads)
    word = np.cumsum(heads[inside]) - 1
    folded = chars[inside].astype(np.uint64)
    folded[(folded >= 65) & (folded <= 90)] += np.uint64(32)
    place = (inside - starts[word]).astype(np.uint64)
    letters, opens_word = (place << np.uint64(21)) + folded + np.uint64(1), np.flatnonzero(heads[inside])
    hashes = _mixed(np.add.reduceat(_mixed(letters), opens_word))
    checks = _mixed(np.add.reduceat(_mixed(letters * np.uint64(_CHECK_BASE)), opens_word)) if checked else None

    before_space = np.append(space[1:], True)
    stops = np.flatnonzero((chars == 10) | (kinds & _WIDE_STOP > 0) | (kinds & _STOP > 0) & before_space) + 1
    pauses = np.flatnonzero((kinds & _WIDE_PAUSE > 0) | (kinds & _PAUSE > 0) & before_space) + 1
    at = starts.copy()  # where a piece starts that begins with this word
    solid = np.append(np.flatnonzero(~space), len(chars))
    is_cut, is_sentence = np.zeros(len(starts) + 1, bool), np.zeros(len(starts) + 1, bool)
    ends = np.sort(np.concatenate([stops, pauses]))
    next_word = np.searchsorted(starts, ends)
    is_cut[next_word] = True
    is_sentence[np.searchsorted(starts, stops)] = True
    known = next_word < len(starts)
    at[next_word[known]] = solid[np.searchsorted(solid, ends[known])]
    text_of_word = np.searchsorted(begins, starts, "right") - 1
    opens = np.flatnonzero(np.diff(text_of_word, prepend=-1))
    is_cut[opens] = is_sentence[opens] = True
    at[opens] = begins[text_of_word[opens]]
    is_cut[_inner_cuts(hashes, np.cumsum(is_cut[:-1]))] = True
    is_cut[-1] = True
    words = np.flatnonzero(is_cut)
    first = words[:-1]
    return Pieces(text_of_word[first], at[first] - begins[text_of_word[first]], np.cumsum(is_sentence)[first], words, hashes, checks)


def spans(texts: list[str | None], least: int = SPAN_PIECES, least_words: int = SPAN_WORDS,
          checked: bool = False) -> tuple[np.ndarray | None, ...]:
    """Text number, first piece, last piece, hash and, if ``checked``, check of the shortest spans that start, and that end, at each piece."""
    found = pieces(texts, checked)
    n, words = len(found.text), found.words
    each = np.arange(n)
    ends = np.maximum(np.searchsorted(words, words[:-1] + least_words), each + least)
    begins = np.minimum(np.searchsorted(words, words[1:] - least_words, "right") - 1, each + 1 - least)
    runs = np.unique(np.concatenate([(each * (n + 1) + ends)[ends <= n], (begins * (n + 1) + each + 1)[begins >= 0]]))
    first, end = np.divmod(runs, n + 1)
    one_text = found.text[first] == found.text[end - 1]
    first, end = first[one_text], end[one_text]
    opening = np.searchsorted(found.text, found.text[first])
    named = (None if h is None else _span_hashes(h, words[first], words[end], base)
             for h, base in ((found.hashes, _BASE), (found.checks, _CHECK_BASE)))
    return found.text[first], first - opening, end - 1 - opening, *named


def _span_hashes(words: np.ndarray, first: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hashes of runs of words, from sums of all words' hashes times growing powers of ``base``."""
    powers, back = (np.cumprod(np.full(len(words) + 1, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])])
    return _mixed((sums[end] - sums[first]) * back[first]).view(np.int64)


def repeated_pieces(docs: DataFrame, least: int = SPAN_PIECES, least_words: int = SPAN_WORDS) -> DataFrame:
    """Spans to remove: ``key`` of the document and ``cuts``, its (first, last) runs of pieces.  Takes id, key, text."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in common.slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(spans(part.column("text").to_pylist(), least, least_words)[3])], ["span"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in common.slices(batch, "text", SLICE_BYTES):
                text, first, last, span, check = spans(part.column("text").to_pylist(), least, least_words, True)
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(text)), part.column("key").take(pa.array(text)),
                                                  pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(span), pa.array(check)],
                                                 ["id", "key", "first", "last", "span", "check"])

    spark = docs.sparkSession
    # Counting needs the hashes alone; places are only kept of spans that may be repeated.
    repeated = materialize(docs.select("text").mapInArrow(hashes, "span long").groupBy("span").count().where("count > 1")
                           .select("span"), spark, "repeated_spans")
    found = docs.select("id", "key", "text").mapInArrow(
        placed, f"id {docs.schema['id'].dataType.simpleString()}, key struct<a:long,b:long>, first int, last int, span long, check long")
    found = materialize(common.possible_matches(found, "span", repeated), spark, "places_of_spans")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "key", "first", "last")
    # Written out first, so that the join can split the rows of a very common span.
    kept = materialize(found.groupBy("span", "check").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
                       .select("span", "check", "kept"), spark, "first_occurrences")
    # In a text that repeats itself at once, a span can overlap its own first occurrence, which stays whole.
    first = F.when(F.col("key") == F.col("kept.key"), F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    again = found.join(kept, ["span", "check"]).where(place != F.col("kept")).withColumn("first", first).where("first <= last")
    return again.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("cuts"))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = SPAN_PIECES,
                    least_words: int = SPAN_WORDS) -> DataFrame:
    """Every document without the passages that repeat an earlier one.

    Returns ``id``, ``text`` (what is left), ``n_sentences`` and ``n_removed``, the sentences that are gone in whole or in
    part.  The first occurrence is the one in the document with the smallest id, and there the first.  Ids may be of any
    type that sorts.  Null texts stay null and have no sentences.  Rows that repeat both id and text are one document
    and are treated alike.
    """
    # Two hashes that begin with different seeds name a document.
    key = F.struct(F.xxhash64("id", "text").alias("a"), F.xxhash64("text", "id").alias("b"))
    docs = common.columns(docs, id=id_col, text=text_col).select("id", key.alias("key"), "text")
    id_kind = docs.schema["id"].dataType.simpleString()
    cuts = materialize(repeated_pieces(docs, least, least_words), docs.sparkSession, "repeated_pieces")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in common.slices(batch, "text", SLICE_BYTES):
                texts, runs = part.column("text").to_pylist(), part.column("cuts").to_pylist()
                found = pieces(texts)
                bounds = np.searchsorted(found.text, np.arange(len(texts) + 1))
                rows = []
                for text, gone, a, b in zip(texts, runs, bounds, bounds[1:]):
                    sentences = found.sentence[a:b]
                    total = int(sentences[-1] - sentences[0] + 1) if a < b else int(bool(text))
                    if not gone:
                        rows.append((text, total, 0))
                        continue
                    out = np.zeros(b - a, bool)
                    for c in gone:
                        out[c["first"]:c["last"] + 1] = True
                    places = [*found.start[a:b].tolist(), len(text)]
                    left = "".join(text[places[k]:places[k + 1]] for k in np.flatnonzero(~out))
                    rows.append((left, total, len(np.unique(sentences[out]))))
                left, total, removed = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(left, pa.string()), pa.array(total, pa.int64()),
                                                  pa.array(removed, pa.int64())], ["id", "text", "n_sentences", "n_removed"])

    # Only documents that may have cuts are shuffled to meet them.
    marked = common.mark_possible(docs, "key", cuts.select("key"), "touched")
    both = (marked.where("touched").join(cuts, "key", "left").select("id", "text", "cuts").unionByName(
        marked.where("not touched").select("id", "text", F.lit(None).cast(cuts.schema["cuts"].dataType).alias("cuts"))))
    return both.mapInArrow(cut, f"id {id_kind}, text string, n_sentences long, n_removed long")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that an earlier document, or an earlier part of the same one, already has."""
    left = remove_repeated(common.table(spark, data_dir, "documents"))
    return left.withColumnRenamed("id", "doc_id")
