"""Benchmark decontamination: find, cut out or drop benchmark passages in training documents.

The distinct word windows of the benchmark form a hash set that every task holds; each document
is scanned once, window by window, without a shuffle.  A window whose hash is in the set is
compared word for word before it counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptcast.llm import common
from adoptcast.session import materialize

WINDOW_WORDS = 10
# Windows held by a task at once.  A larger benchmark is scanned in several passes over the documents.
WINDOWS_PER_PASS = 400_000

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the benchmark texts with the items that hold them.

    Returns ``window`` (its words joined by single spaces, UTF-8), ``size`` (words) and ``items``
    (distinct item ids as strings, sorted).  An item shorter than a window is one window; an item
    without words, or with a null text, has none.  A null item id marks words but names no item.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                w = common.words(text)
                size = min(window, len(w))
                found = list({b" ".join(w[i:i + size]) for i in range(len(w) - size + 1)}) if w else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(found), pa.string()), pa.array(found, pa.binary()),
                     pa.array([size] * len(found), pa.int32())], ["item", "window", "size"])

    texts = common.columns(benchmark, item=item_col, text=text_col).withColumn("item", F.col("item").cast("string"))
    return (texts.mapInArrow(cut, "item string, window binary, size int")
            .groupBy("window", "size").agg(F.sort_array(F.collect_set("item")).alias("items")))


class WindowSet:
    """Hash set of benchmark windows, prepared for scanning lists of words."""

    def __init__(self, rows: list[tuple[bytes, int, list[str]]]):
        self.items = {w: items for w, _, items in rows}
        self.vocabulary = {w: i for i, w in enumerate(sorted({x for k in self.items for x in k.split(b" ")}), 1)}
        draw = np.random.default_rng(7)
        self.codes = draw.integers(1, 2**63, len(self.vocabulary) + 1, np.uint64) | np.uint64(1)
        self.sizes = sorted({size for _, size, _ in rows})
        self.hashes = {}
        for size in self.sizes:
            ids = np.array([[self.vocabulary[x] for x in w.split(b" ")] for w, s, _ in rows if s == size])
            self.hashes[size] = np.unique(self._hash(ids.T))

    def _hash(self, ids) -> np.ndarray:
        h = np.zeros(len(ids[0]), np.uint64)
        for column in ids:
            h = h * np.uint64(0x9E3779B97F4A7C15) + self.codes[column]
        return h

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside an occurring window, and the items of those windows."""
        hit, items = np.zeros(len(words) + 1, np.int32), set()
        get = self.vocabulary.get
        ids = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for size in self.sizes:
            if size > len(words):
                continue
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            if len(starts):
                h, known = self._hash([ids[starts + j] for j in range(size)]), self.hashes[size]
                starts = starts[known[np.minimum(np.searchsorted(known, h), len(known) - 1)] == h]
            for s in starts.tolist():
                found = self.items.get(b" ".join(words[s:s + size]))
                if found is not None:
                    hit[s] += 1
                    hit[s + size] -= 1
                    items.update(found)
        return np.cumsum(hit[:-1]) > 0, items


def runs_of(mask: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of true values as (first, last) indexes."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return list(zip(edge[::2].tolist(), (edge[1::2] - 1).tolist()))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       window: int = WINDOW_WORDS, windows_per_pass: int = WINDOWS_PER_PASS,
                       result: str = "contamination") -> DataFrame:
    """Add a column ``result`` to every document: its benchmark passages.

    The column is a struct of ``n_words``, ``runs`` (maximal runs of hit words, by word index) and
    ``items`` (sorted ids of the items with an occurring window).  Null and empty texts have no words
    and no runs; repeated documents are judged one by one; an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    known = materialize(benchmark_windows(benchmark, item_col, window=window), spark, "benchmark_windows")
    passes = max(1, -(-known.count() // windows_per_pass))
    schema = docs.select("*", F.lit(None).cast(
        "struct<n_words:long,runs:array<struct<first:int,last:int>>,items:array<string>>").alias(result)).schema
    position = docs.columns.index(text_col)
    for k in range(passes):
        part = known.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k)
        shared = spark.sparkContext.broadcast([(bytes(r.window), r.size, list(r["items"])) for r in part.collect()])

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, first=k == 0) -> Iterator[pa.RecordBatch]:
            windows = WindowSet(shared.value)
            for whole in batches:
                for batch in common.slices(whole, whole.schema.names[position]):
                    before = [None] * len(batch) if first else batch.column(batch.num_columns - 1).to_pylist()
                    found = []
                    for text, old in zip(batch.column(position).to_pylist(), before):
                        w = common.words(text)
                        hit, items = windows.scan(w)
                        if old:
                            items.update(old["items"])
                            for r in old["runs"]:
                                hit[r["first"]:r["last"] + 1] = True
                        found.append({"n_words": len(w), "items": sorted(items),
                                      "runs": [{"first": a, "last": b} for a, b in runs_of(hit)]})
                    kept = batch.columns if first else batch.columns[:-1]
                    yield pa.RecordBatch.from_arrays([*kept, pa.array(found, _FOUND)],
                                                     [f"c{i}" for i in range(len(kept) + 1)])

        docs = docs.mapInArrow(scan, schema)
        if k + 1 < passes:
            docs = materialize(docs, spark, "scanned_documents")
    return docs


_FOUND = pa.struct([("n_words", pa.int64()),
                    ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    ("items", pa.list_(pa.string()))])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW_WORDS,
                      short_share: float = 0.0) -> DataFrame:
    """The documents without any benchmark passage, with their columns unchanged.

    Passages shorter than a window, which come from short items, count only if the hit words are more than
    ``short_share`` of the document.
    """
    name = common.free_name(docs, "contamination")
    found = F.col(name)
    size = lambda r: r["last"] - r["first"] + 1
    hit = F.aggregate(found["runs"], F.lit(0).cast("long"), lambda n, r: n + size(r))
    leaks = F.exists(found["runs"], lambda r: size(r) >= window) | (hit > short_share * found["n_words"])
    return find_contamination(docs, benchmark, text_col, window=window, result=name).where(~leaks).drop(name)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """All documents, with every hit run of words cut out of the text (from its first word to its last)."""
    found = common.free_name(docs, "contamination")

    @F.pandas_udf("string")
    def cut(texts, runs):
        def one(text, spans):
            if text is None or not len(spans):
                return text
            raw = text.encode("utf-8", "replace")
            at = [m.span() for m in _WORD.finditer(raw)]
            kept, end = [], 0
            for r in spans:
                kept.append(raw[end:at[r["first"]][0]])
                end = at[r["last"]][1]
            return b"".join([*kept, raw[end:]]).decode("utf-8")
        return texts.combine(runs, one)

    return (find_contamination(docs, benchmark, text_col, result=found)
            .withColumn(text_col, cut(F.col(text_col), F.col(found)["runs"])).drop(found))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat benchmark passages: words hit, and the items they come from."""
    docs = common.columns(common.table(spark, data_dir, "documents"), doc_id="doc_id", text="text")
    found = find_contamination(docs, common.table(spark, data_dir, "benchmark"))
    hits = F.aggregate("contamination.runs", F.lit(0).cast("long"),
                       lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select(
        "doc_id", F.col("contamination.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "contamination.items"), 256).alias("items_sha256"),
        (F.size("contamination.runs") > 0).alias("contaminated"))
