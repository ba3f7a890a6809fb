"""Similarity join of documents on word n-grams, by MinHash banding.

The numbers of bands and of rows in a band follow from the wanted recall at the threshold.  Documents
meet where a band of their signatures is equal; every meeting is verified on the full n-gram sets.
Equal sets are joined once, as one class.  The members of a band bucket are dealt into blocks of bounded
size, and a task compares two blocks.  It returns, for each member, how many partners it has and one link
into its connected group, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptcast.llm import common
from adoptcast.session import materialize

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MOST_HASHES = 128
BLOCK_BYTES = 4 << 20  # n-gram sets of one block
BLOCK_MEMBERS = 1500

_STEP = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(threshold: float, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective bands that find a pair at the threshold with the wanted recall."""
    for rows in range(most_hashes, 0, -1):
        miss = 1 - threshold ** rows
        bands = max(1, int(np.ceil(np.log(1 - recall) / np.log(miss)))) if miss else 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("the wanted recall needs more hashes")


def ngram_set(text: str | None, n: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams; fewer than n words are one n-gram, none are none."""
    words = common.words(text)
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(codes))
    grams = np.zeros(len(codes) - n + 1, np.uint64)
    for k in range(n):
        grams = (grams ^ codes[k:len(codes) - n + 1 + k]) * _STEP
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash for each band of the MinHash signature."""
    draw = np.random.default_rng(11)
    factors = draw.integers(1, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    signature = np.full(bands * rows, 2**64 - 1, np.uint64)
    for part in np.array_split(grams, len(grams) // 4096 + 1):
        signature = np.minimum(signature, (part[None, :] * factors[:, None]).min(axis=1))
    out = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature.reshape(bands, rows).T:
        out = (out ^ column) * _STEP
        out ^= out >> np.uint64(31)
    return out


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``grams`` (set size), ``set_hash`` and ``bands`` of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in common.slices(batch, "text"):
                sets = [ngram_set(t, n) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int32()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([band_hashes(s, bands, rows).view(np.int64) if len(s) else None for s in sets],
                             pa.list_(pa.int64()))], ["id", "grams", "set_hash", "bands"])
    return docs.mapInArrow(sign, "id long, grams int, set_hash binary, bands array<long>")


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """The distinct n-gram sets of the texts: ``set_hash`` and ``grams`` (the bytes of the sorted hashes)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in common.slices(batch, "text", 1 << 20):
                sets = [ngram_set(t, n).tobytes() for t in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                                                  pa.array(sets, pa.binary())], ["set_hash", "grams"])
    return docs.select("text").mapInArrow(cut, "set_hash binary, grams binary").dropDuplicates(["set_hash"])


def compare_blocks(left: pd.DataFrame, right: pd.DataFrame | None, band: int, threshold: float):
    """Partners and links within one block, or between two, of a bucket.

    A pair counts only in the first band that both signatures share.  Returns (id, partners, link) for each
    document with a partner; ``link`` is the smallest id of its connected group here.
    """
    both = left if right is None else pd.concat([left, right], ignore_index=True)
    sets = [np.frombuffer(g, np.uint64) for g in both["grams"]]
    sizes = np.array([len(s) for s in sets])
    bands = np.array(both["bands"].tolist())
    owner = np.repeat(np.arange(len(sets)), sizes)
    gram, at = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(at, minlength=len(gram)) > 1
    column = np.cumsum(shared) - 1
    owner, at = owner[shared[at]], column[at[shared[at]]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    common_grams = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, (8 << 20) // max(1, len(sets)))  # so many columns of the incidence matrix at once
    for first in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(at, [first, first + step])
        matrix = np.zeros((len(sets), step if first + step <= shared.sum() else int(shared.sum()) - first), np.float32)
        matrix[owner[a:b], at[a:b] - first] = 1
        common_grams += matrix @ matrix.T
    union = sizes[:, None] + sizes[None, :] - common_grams
    similar = common_grams >= threshold * union - 1e-6 * union
    np.fill_diagonal(similar, False)
    if right is not None:
        similar[:len(left), :len(left)] = similar[len(left):, len(left):] = False
    earlier = np.zeros_like(similar)
    for k in range(band):
        earlier |= bands[:, k][:, None] == bands[:, k][None, :]
    copies = both["copies"].to_numpy()
    partners = (similar & ~earlier) @ copies
    ids = both["id"].to_numpy()
    link = ids.copy()
    while True:  # smallest id of each connected group
        new = np.minimum(link, np.where(similar, link[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (new == link).all():
            break
        link = new
    linked = similar.any(axis=1)
    return ids[linked], partners[linked], link[linked]


def _verified(members: DataFrame, threshold: float, block_bytes: int) -> DataFrame:
    """Partners and links of the members (band, bucket, id, copies, bands, grams, bytes, size) of all buckets."""
    blocks = F.greatest(F.ceil(F.col("bytes") / block_bytes), F.ceil(F.col("size") / BLOCK_MEMBERS), F.lit(1)).cast("int")
    dealt = (members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(key, rows: pd.DataFrame) -> pd.DataFrame:
        band, _, low, high = key
        left = rows if low == high else rows[rows["block"] == low]
        right = None if low == high else rows[rows["block"] == high]
        if len(rows) < 2 or not len(left) or right is not None and not len(right):
            return pd.DataFrame({"id": [], "partners": [], "link": []}, dtype="int64")
        ids, partners, link = compare_blocks(left, right, int(band), threshold)
        return pd.DataFrame({"id": ids, "partners": partners, "link": link})

    return (dealt.groupBy("band", "bucket", "low", "high")
            .applyInPandas(compare, "id long, partners long, link long"))


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id of each connected group, for every id in ``links`` (id, link).

    Each round every id takes the smallest label among itself and its neighbours, then its label's label.
    Rounds are written out, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    edges = links.where("id != link").distinct()
    edges = materialize(edges.unionByName(edges.select(F.col("link").alias("id"), F.col("id").alias("link"))), spark, "links")
    labels = materialize(edges.groupBy("id").agg(F.least("id", F.min("link")).alias("label")), spark, "labels")
    while True:
        near = edges.join(labels.select(F.col("id").alias("link"), "label"), "link").groupBy("id").agg(F.min("label").alias("near"))
        new = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        new = materialize(new.join(jump, "label", "left").select(
            "id", "old", F.least("label", F.coalesce("next", "label")).alias("label")), spark, "labels")
        labels = new.select("id", "label")
        if new.where("old != label").isEmpty():
            return labels


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = NGRAM_WORDS,
                      threshold: float = THRESHOLD, recall: float = RECALL, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of documents whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns per row ``id``, ``group_id`` (smallest id connected to it) and ``partners`` (how many other documents
    are similar to this one; copies count each).  Texts without words, null ones included, have no partner and are
    their own group.  Ids are integers; rows that repeat an id count as copies.
    """
    spark = docs.sparkSession
    bands, rows = choose_bands(threshold, recall)
    docs = common.columns(docs, id=id_col, text=text_col).withColumn("id", F.col("id").cast("long"))
    signed = materialize(_signatures(docs, n, bands, rows), spark, "signatures")
    classes = materialize(signed.where("grams > 0").groupBy("set_hash").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
        F.first("grams").alias("n_grams")), spark, "classes")
    met = classes.select("set_hash", "n_grams", F.posexplode("bands").alias("band", "bucket"))
    buckets = met.groupBy("band", "bucket").agg(
        F.count("*").alias("size"), F.sum(F.col("n_grams").cast("long") * 8).alias("bytes"),
        F.bit_xor(F.xxhash64("set_hash")).alias("who"),
        F.bit_xor(F.xxhash64("set_hash", F.lit(1))).alias("who_else")).where("size > 1")
    # Bands in which exactly the same documents meet are compared once, in the first of them.
    buckets = buckets.groupBy("size", "bytes", "who", "who_else").agg(F.min(F.struct("band", "bucket")).alias("b"))
    members = materialize(met.drop("n_grams").join(buckets.select("b.*", "size", "bytes"), ["band", "bucket"]),
                          spark, "band_members")
    near = materialize(classes.join(members.select("set_hash").distinct(), "set_hash", "left_semi")
                       .select("set_hash", "id", "copies", "bands"), spark, "near_classes")
    sets = _sets(common.possible_matches(docs, "id", near.select("id")).join(near.select("id"), "id", "left_semi"), n)
    compared = members.join(near.join(sets, "set_hash"), "set_hash").drop("set_hash")
    found = materialize(_verified(compared, threshold, block_bytes), spark, "verified_links")
    groups = connected_groups(found.select("id", "link"))
    partners = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    known = (classes.select("set_hash", "id", "copies").join(groups, "id", "left").join(partners, "id", "left")
             .select("set_hash", F.coalesce("label", "id").alias("group_id"),
                     (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("partners")))
    own = signed.select("id", F.when(F.col("grams") > 0, F.col("set_hash")).alias("set_hash"))
    return own.join(known, "set_hash", "left").select(
        "id", F.coalesce("group_id", "id").alias("group_id"), F.coalesce("partners", F.lit(0)).cast("long").alias("partners"))


def drop_similar(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents without those similar to an earlier row; columns unchanged.

    Rows are told apart by their place, so null and repeated ids matter to none.
    """
    row = common.free_name(docs, "row_number")
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), docs.sparkSession, "numbered_documents")
    groups = similar_documents(numbered, row, text_col, **options)
    dropped = materialize(groups.where("id != group_id").select(F.col("id").alias(row)), docs.sparkSession, "similar_documents")
    return numbered.join(dropped, row, "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that nearly repeat each other: the group of each, and how many others are like it."""
    groups = similar_documents(common.table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.col("group_id").alias("class_id"), F.col("partners").alias("n_links"))
