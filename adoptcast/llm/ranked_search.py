"""Ranked lexical search: the best documents for every item, by exact dual-tree search.

Both sides are points with a coordinate for each term: how much the term weighs in an item, and how much impact it has
in a document.  Items and documents lie in hierarchies whose nodes hold the maximum of each coordinate, so the product
of two nodes' maxima bounds what any document below the one can score for any item below the other.  Where that bound
does not reach the weakest k-th score that the node's items have found so far, the whole batch of pairs is skipped.

Documents stay in the partitions they are read in.  Every task searches its own with the items' hierarchy and returns
its k best documents for each item; items are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adoptcast.llm import common
from adoptcast.session import materialize

BLOCK_CHARS = 1 << 19  # of item texts that are searched for in one pass over the documents
ITEM_LEAF = 16
DOC_LEAF = 64
BATCH_DOCS = 4096
NO_ID = np.iinfo(np.int64).max


def term_impact(count: np.ndarray, length: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight: rising with its count, falling with length."""
    norm = 100 - 25 + (25 * length * documents) // max(all_terms, 1)
    return (1_000_000_000 * count) // (1000 * count + 12 * norm)


def term_weight(documents: int, holding: int) -> int:
    """The rarer a term, the higher its weight."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ItemNode:
    """Items ``first`` to ``last`` (exclusive): the terms they use and the largest weight of each."""

    __slots__ = ("first", "last", "terms", "most", "children", "weights")

    def __init__(self, first: int, last: int, items: list[dict[int, int]], kind: str):
        self.first, self.last, self.weights = first, last, None
        self.terms = np.unique(np.fromiter((t for item in items[first:last] for t in item), np.int64))
        weights = np.zeros((len(self.terms), last - first), kind)
        for j, item in enumerate(items[first:last]):
            weights[np.searchsorted(self.terms, list(item)), j] = list(item.values())
        self.most = weights.max(axis=1) if len(self.terms) else np.zeros(0, kind)
        if last - first <= ITEM_LEAF:
            self.children, self.weights = [], weights
        else:
            half = (first + last) // 2
            self.children = [ItemNode(first, half, items, kind), ItemNode(half, last, items, kind)]


class DocNode:
    """Documents ``first`` to ``last`` (exclusive) of a batch, with the largest impact of each term."""

    __slots__ = ("first", "last", "most", "children")

    def __init__(self, first: int, last: int, most: np.ndarray, children: list):
        self.first, self.last, self.most, self.children = first, last, most, children


class Search:
    """The k best documents of every item so far, and the search that improves them batch by batch."""

    def __init__(self, root: ItemNode, n_terms: int, k: int, kind: str):
        self.root, self.n_terms, self.k, self.kind = root, n_terms, k, kind
        self.weakest = np.ones(root.last, np.int64)  # a document must score this much to be of use
        self.scores = [np.zeros(0, np.int64) for _ in range(root.last)]
        self.ids = [np.zeros(0, np.int64) for _ in range(root.last)]

    def add(self, ids: np.ndarray, terms: np.ndarray, impacts: np.ndarray, lengths: np.ndarray) -> None:
        """Search one batch; ``terms`` and ``impacts`` lie document after document, ``lengths`` of them for each."""
        starts = np.cumsum(lengths) - lengths
        held = np.flatnonzero(lengths)
        if not len(held):
            return
        # Documents whose heaviest term is the same lie together, so that nodes stay narrow.
        heaviest = self._weight_of_terms()[terms] * impacts
        top = np.maximum.reduceat(heaviest, starts[held])
        first_top = np.flatnonzero(heaviest == np.repeat(top, lengths[held]))
        owner = np.repeat(np.arange(len(held)), lengths[held])[first_top]
        lead = terms[first_top[np.searchsorted(owner, np.arange(len(held)))]]
        order = held[np.argsort(lead, kind="stable")]
        self.batch_ids, self.starts, self.lengths = ids[order], starts[order], lengths[order]
        self.terms, self.impacts = terms, impacts
        level = [DocNode(a, min(a + DOC_LEAF, len(order)), self._dense(a, min(a + DOC_LEAF, len(order))).max(axis=0), [])
                 for a in range(0, len(order), DOC_LEAF)]
        while len(level) > 1:
            pairs = [level[i:i + 2] for i in range(0, len(level), 2)]
            level = [DocNode(p[0].first, p[-1].last, reduce(np.maximum, [x.most for x in p]), p) for p in pairs]
        self._visit(level[0], [self.root])

    def _weight_of_terms(self) -> np.ndarray:
        weights = np.zeros(self.n_terms, self.kind)
        weights[self.root.terms] = self.root.most
        return weights

    def _dense(self, first: int, last: int) -> np.ndarray:
        """The documents' impacts as a matrix."""
        out = np.zeros((last - first, self.n_terms), self.kind)
        for i in range(first, last):
            of = slice(self.starts[i], self.starts[i] + self.lengths[i])
            out[i - first, self.terms[of]] = self.impacts[of]
        return out

    def _useful(self, docs: DocNode, items: ItemNode) -> bool:
        return docs.most[items.terms] @ items.most >= self.weakest[items.first:items.last].min()

    def _visit(self, docs: DocNode, candidates: list[ItemNode]) -> None:
        """Go down both hierarchies at once with the item nodes that documents below may still serve."""
        useful = [i for i in candidates if self._useful(docs, i)]
        if not useful:
            return
        if docs.children:
            below = [c for i in useful for c in i.children or [i]]
            # What promises most comes first: it raises the scores that the rest has to reach.
            for child in sorted(docs.children, key=lambda d: -(d.most[self.root.terms] @ self.root.most)):
                self._visit(child, below)
            return
        impacts = self._dense(docs.first, docs.last)
        while useful:
            items = useful.pop()
            if items.children:
                useful += [c for c in items.children if self._useful(docs, c)]
            else:
                self._score(docs, items, impacts)

    def _score(self, docs: DocNode, items: ItemNode, impacts: np.ndarray) -> None:
        scores = (impacts[:, items.terms] @ items.weights).astype(np.int64)
        reached = scores >= self.weakest[items.first:items.last]
        for j in np.flatnonzero(reached.any(axis=0)):
            item, new = items.first + j, np.flatnonzero(reached[:, j])
            score = np.concatenate([self.scores[item], scores[new, j]])
            ids = np.concatenate([self.ids[item], self.batch_ids[docs.first + new]])
            best = np.lexsort((ids, -score))[:self.k]
            self.scores[item], self.ids[item] = score[best], ids[best]
            if len(best) == self.k:
                self.weakest[item] = max(score[best[-1]], 1)


def _term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``id``, ``n_terms`` of every document with terms, and its counts of the given ones (``terms``, ``counts``)."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in common.slices(batch, "text"):
                ids, lengths, ends, found, counts = [], [], [0], [], []
                for i, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                    words = common.words(text)
                    if not words:
                        continue
                    held = Counter(map(known.get, words))
                    held.pop(None, None)
                    ids.append(i)
                    lengths.append(len(words))
                    found += held.keys()
                    counts += held.values()
                    ends.append(len(found))
                offsets = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], ["id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n_terms long, terms array<int>, counts array<int>")


def _search_block(docs: DataFrame, items: list[tuple[int, Counter]], k: int) -> DataFrame:
    """The k best documents of every partition for a block of items (row number, words)."""
    spark = docs.sparkSession
    terms = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}))}
    counted = materialize(_term_counts(docs, terms), spark, "item_terms")
    documents, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {w: term_weight(documents, holding.get(i, 0)) for w, i in terms.items()}
    weighted = [(row, {terms[w]: n * weight[w] for w, n in words.items()}) for row, words in items]
    # Items that share their heaviest term lie together.
    weighted.sort(key=lambda x: max(((w, t) for t, w in x[1].items()), default=(0, 0))[1])
    highest = max((sum(x.values()) for _, x in weighted), default=0) * 1_000_000
    kind = "float64" if highest < 1 << 53 else "int64"  # sums stay exact
    tree = spark.sparkContext.broadcast(([row for row, _ in weighted], [x for _, x in weighted]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, weights = tree.value
        found = Search(ItemNode(0, len(weights), weights, kind), len(terms), k, kind)
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(first, BATCH_DOCS)
                lengths = np.asarray(part.column("terms").value_lengths(), np.int64)
                count = np.asarray(part.column("counts").flatten(), np.int64)
                impacts = term_impact(count, np.repeat(np.asarray(part.column("n_terms")), lengths), documents, all_terms)
                found.add(np.asarray(part.column("id").fill_null(NO_ID)), np.asarray(part.column("terms").flatten()), impacts, lengths)
        ids = np.concatenate(found.ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(rows, [len(x) for x in found.ids]), pa.int64()), pa.array(ids, pa.int64(), mask=ids == NO_ID),
             pa.array(np.concatenate(found.scores), pa.int64())], ["item", "id", "score"])

    return counted.select("id", "n_terms", "terms", "counts").mapInArrow(search, "item long, id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every item: ``item_id``, ``rank`` (from 1), ``id``, ``score``.

    Terms are runs of ASCII letters (lower-cased), digits and non-ASCII characters; those an item repeats count as often.
    Equal scores rank by id, null ids last; ids are integers.  Null and empty texts have no terms: such documents are never
    found and do not count, and such items find nothing.  Repeated rows are documents, or items, of their own.
    """
    spark = docs.sparkSession
    docs = common.columns(docs, id=id_col, text=text_col).withColumn("id", F.col("id").cast("long"))
    numbered = materialize(common.columns(items, item_id=item_col, text=item_text_col)
                           .withColumn("item", F.monotonically_increasing_id()), spark, "numbered_items")
    blocks = (numbered.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = []
    for block in range(blocks):
        rows = numbered.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text").collect()
        listed = [(r["item"], words) for r in rows if (words := Counter(common.words(r["text"])))]
        if listed:
            found.append(_search_block(docs, listed, k))
    if not found:
        return numbered.limit(0).select("item_id", F.lit(0).alias("rank"), F.col("item").alias("id"), F.col("item").alias("score"))
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that are closest in words to each benchmark item."""
    found = best_documents(common.table(spark, data_dir, "documents"), common.table(spark, data_dir, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
