"""Exact nearest vectors by integer inner product, in three phases with a uniform threshold.

The components of all vectors are dealt into a few lists, and a pair's score is the sum of what it scores in each.

1. Every block of rows names the pairs that lead each list and their full scores.  The k-th best score that a
   query has gathered over all blocks is a safe cutoff: its result cannot score less.
2. The cutoffs go back to all blocks.  A pair that reaches the cutoff must reach its share of it, the cutoff
   divided by the number of lists, in at least one list; only such entries are collected.
3. Their scores are completed from the other lists, and those that reach the cutoff are ranked.

Queries meet rows in blocks of bounded size.  No block sends more than k entries a query, so neither a vector
that thousands of rows repeat nor a tie of any size makes a result or a task grow.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adoptcast.llm import common
from adoptcast.session import materialize

LISTS = 2
BLOCK = 4096  # queries, and rows, that one task compares at once
CHUNK = 256  # queries of a block whose scores are in memory at once
LARGEST = (1 << 63) - 1  # scores beyond 64 bits count as this or as its negative


def _matrix(column: pa.ChunkedArray, width: int, kind: str) -> np.ndarray:
    """Vectors as the rows of a matrix; missing components count as 0."""
    column = column.combine_chunks()
    lengths = np.asarray(pc.list_value_length(column), np.int64)
    out = np.zeros((len(lengths), width), kind)
    out[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten())
    return out


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products; those of 64-bit integers are exact where they fit 64 bits, else the nearest that does."""
    out = queries @ vectors.T
    if out.dtype == np.int64:  # wrapped beyond 64 bits; the sign and size of the rounded product tell where
        rounded = queries.astype(np.float64) @ vectors.T.astype(np.float64)
        size = np.abs(rounded)
        beyond = (size >= 1.5 * 2.0 ** 63) | ((size > 2.0 ** 62) & ((out < 0) != (rounded < 0)))
        out[beyond] = np.where(rounded[beyond] > 0, LARGEST, -LARGEST)
        np.maximum(out, -LARGEST, out=out)
    return out


class _Block:
    """Queries and rows of one block, the rows by ascending id, with their scores list by list."""

    def __init__(self, queries: pa.Table, rows: pa.Table, width: int, kind: str, lists: int):
        self.rows = rows.take(pc.sort_indices(rows, [("id", "ascending"), ("row", "ascending")]))
        self.asked = np.asarray(queries["row"])
        self.queries, self.vectors = (_matrix(t["vector"], width, kind) for t in (queries, self.rows))
        self.lists = lists
        self.nothing = -np.inf if kind != "int64" else -LARGEST - 1

    def scores(self, chunk: slice) -> list[np.ndarray]:
        """What the queries of a chunk score with all rows in each list; a query's own row scores nothing."""
        own = self.asked[chunk, None] == np.asarray(self.rows["row"])
        out = [_inner_products(self.queries[chunk, j::self.lists], self.vectors[:, j::self.lists]) for j in range(self.lists)]
        for part in out:
            part[own] = self.nothing
        return out

    def chunks(self):
        return (slice(a, a + CHUNK) for a in range(0, len(self.asked), CHUNK))

    def leaders(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Queries and full scores of the k best of the pairs that are among the k first of a list."""
        found = []
        for chunk in self.chunks():
            parts = self.scores(chunk)
            rest = max(len(self.vectors) - k, 0)
            first = np.sort(np.hstack([np.argpartition(p, rest, axis=1)[:, rest:] for p in parts]), axis=1)
            total = sum(np.take_along_axis(p, first, axis=1) for p in parts)
            total[:, 1:][first[:, 1:] == first[:, :-1]] = self.nothing  # a pair can lead several lists
            total = np.sort(total, axis=1)[:, ::-1][:, :k]
            query, place = np.nonzero(total > self.nothing)
            found.append((self.asked[chunk][query], total[query, place]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def sufficient(self, cutoffs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, rows (places) and scores of the pairs that reach their query's cutoff, the k best of each query."""
        found = []
        for chunk in self.chunks():
            parts = self.scores(chunk)
            cutoff = cutoffs[chunk, None]
            entry = reduce(np.logical_or, [(p * self.lists >= cutoff) & (p > self.nothing) for p in parts])
            query, row = np.nonzero(entry)
            total = sum(p[query, row] for p in parts)
            kept = total >= cutoff[query, 0]
            query, row, total = query[kept], row[kept], total[kept]
            order = np.lexsort((row, -total, query))
            query, row, total = query[order], row[order], total[order]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((self.asked[chunk][query[kept]], row[kept], total[kept]))
        return tuple(np.concatenate(x) for x in zip(*found))


def top_matches(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                k: int = 20, scale: int = 64, lists: int = LISTS, block: int = BLOCK) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row for which ``is_query`` holds.

    Components count as the integers floor(scale * x).  Returns ``query_id``, ``rank`` (from 1), ``id`` and
    ``score``; equal scores rank by id, null ids last.  A query's own row is no match for it, but other rows with
    the same id or vector are, and a repeated query is answered once for each row.  Vectors that are null or hold
    null or non-finite components take no part; of vectors of different lengths the shorter one ends in zeros.
    Scores beyond 64-bit integers count as the nearest one.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(finite)
    rows = materialize(rows.select(F.monotonically_increasing_id().alias("row"), "id", "asks", F.transform(
        "vector", lambda x: F.floor(x * F.lit(float(scale)))).alias("vector")), spark, "integer_vectors")
    largest = F.greatest(F.array_max("vector").cast("double"), -F.array_min("vector").cast("double"))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"), F.max(F.size("vector")).alias("width"),
                    F.max(largest).alias("largest")).first()
    width, highest = size["width"] or 0, int(size["largest"] or 0) ** 2 * (size["width"] or 0) * lists
    kind = "float32" if highest < 1 << 24 else "float64" if highest < 1 << 53 else "int64"  # sums stay exact
    lists = 1 if kind == "int64" else lists  # what a pair scores in one of several lists might not fit
    query_blocks, row_blocks = (-(-size[c] // block) or 1 for c in ("queries", "rows"))

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        # Both sides number their blocks with the same type: equal numbers of other types go to other partitions.
        return (df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("query_block", "row_block"))

    asked = rows.where("asks").select("row", "vector")
    against = dealt(rows.select("row", "id", "vector"), "row_block", row_blocks, "query_block", query_blocks)

    def gather(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        query, score = _Block(queries, rows, width, kind, lists).leaders(k)
        return pa.table({"query": query, "score": score.astype(np.int64)})

    def resolve(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"query": pa.array([], pa.int64()), "row": pa.array([], pa.int64()),
                             "id": pa.array([], rows.schema.field("id").type), "score": pa.array([], pa.int64())})
        both = _Block(queries, rows, width, kind, lists)
        cutoffs = np.asarray(queries["cutoff"].fill_null(-LARGEST))
        query, place, score = both.sufficient(cutoffs, k)
        chosen = both.rows.take(pa.array(place))
        return pa.table({"query": query, "row": chosen["row"], "id": chosen["id"], "score": score.astype(np.int64)})

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    leading = (dealt(asked, "query_block", query_blocks, "row_block", row_blocks).cogroup(against)
               .applyInArrow(gather, "query long, score long"))
    cutoffs = leading.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).where(F.col("rank") == k)
    asked = materialize(asked.join(cutoffs.select(F.col("query").alias("row"), F.col("score").alias("cutoff")), "row", "left"),
                        spark, "query_cutoffs")
    kept = (dealt(asked, "query_block", query_blocks, "row_block", row_blocks).cogroup(against)
            .applyInArrow(resolve, f"query long, row long, id {rows.schema['id'].dataType.simpleString()}, score long"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = rows.where("asks").select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return ranked.join(names, "query").select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    found = top_matches(common.table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
