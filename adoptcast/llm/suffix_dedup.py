"""Removal of repeated byte strings with suffix arrays built by induced sorting.

Two equal strings of ``length`` bytes hold the same smallest fingerprint of their short substrings.  So each
text is cut into segments of windows with one smallest fingerprint, segments whose fingerprint occurs only
once anywhere are left out, and equal fingerprints meet in one shard.  The suffix array of a shard and its
permuted longest common prefixes then show exactly which strings occur twice.  Where a short passage stands in so many
surroundings that its segments would not fit a shard, their windows are counted one by one instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptcast.llm import common
from adoptcast.session import materialize

LENGTH = 200
GRAM = 64  # bytes of a fingerprinted substring; a power of two
MARKS = 1 << 28  # bits that mark repeated fingerprints (32 MB)
SHARD_BYTES = 2 << 20  # text sorted at once
BUCKETS = 512  # largest alphabet that is sorted by buckets


def fingerprints(text: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of all substrings of ``GRAM`` bytes."""
    h, factor, step = text.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while step < GRAM:
        h = h[:-step] + h[step:] * np.uint64(factor)
        factor, step = factor * factor % 2**64, 2 * step
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _slide(h: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``width`` values."""
    held = 1
    while held < width:
        step = min(held, width - held)
        h = choose(h[:-step], h[step:])
        held += step
    return h


def smallest_places(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Fingerprints that are the smallest of some window of ``length`` bytes, once for each place where they stand."""
    if len(text) < length:
        return np.empty(0, np.uint64)
    h, width = fingerprints(text), length - GRAM + 1
    largest = _slide(np.pad(_slide(h, width, np.minimum), width - 1), width, np.maximum)
    return h[h == largest]


def segments(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of windows with one smallest fingerprint: (fingerprint, first window, last window)."""
    if len(text) < length:
        return np.empty(0, np.uint64), np.empty(0, int), np.empty(0, int)
    h = _slide(fingerprints(text), length - GRAM + 1, np.minimum)
    starts = np.concatenate([[0], np.flatnonzero(h[1:] != h[:-1]) + 1])
    return h[starts], starts, np.append(starts[1:], len(h)) - 1


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an integer string in sorted order; its last symbol must be its only 0.

    Suffixes are classed as smaller or larger than their successor.  The leftmost smaller ones cut the string
    into substrings; these are sorted by induction and named, the string of names is sorted in turn, and
    its order induces the order of all suffixes.  A string of more than ``BUCKETS`` symbols, as names mostly are, is
    sorted by prefix doubling instead: going through so many buckets one by one is far slower.
    """
    n, symbols = len(s), int(s.max()) + 1
    if symbols > BUCKETS:
        return _by_doubling(s)
    changes = np.flatnonzero(s[1:] != s[:-1])
    rises = np.append(s[changes] < s[changes + 1], True)  # a run of one symbol is smaller if a larger one follows
    smaller = np.repeat(rises, np.diff(np.concatenate([[-1], changes, [n - 1]])))
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(leftmost) < 2:
        return _induce(s, smaller, leftmost, symbols)
    rough = _induce(s, smaller, leftmost, symbols)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = rough[is_leftmost[rough]]
    # Name the substrings: neighbours in order get one name if they are equal up to the next leftmost start.
    size = np.zeros(n, np.int64)
    size[leftmost] = np.append(np.diff(leftmost), 0) + 1
    new = np.append(True, size[order[1:]] != size[order[:-1]])
    open_pairs, k = np.flatnonzero(~new), 0
    while len(open_pairs):
        a, b = order[open_pairs], order[open_pairs - 1]
        differ = s[a + k] != s[b + k]
        new[open_pairs[differ]] = True
        k += 1
        open_pairs = open_pairs[~differ & (size[a] > k)]
    names = np.zeros(n, np.int64)
    names[order] = np.cumsum(new) - 1
    if not new.all():
        order = leftmost[suffix_array(names[leftmost])]
    return _induce(s, smaller, order, symbols)


def _induce(s: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """Order all suffixes from the given order of the leftmost smaller ones, one bucket after another."""
    n, counts = len(s), np.bincount(s, minlength=symbols)
    ends = np.cumsum(counts)
    heads = ends - counts
    out = np.full(n, -1, np.int32)
    by_symbol = seeds[np.argsort(s[seeds].astype(np.uint16), kind="stable")]  # 16 bits: sorted by radix
    seed_at = np.searchsorted(s[by_symbol], np.arange(symbols + 1))
    larger_end = heads.copy()  # where the larger suffixes of each bucket end so far

    def before(suffixes: np.ndarray, want_smaller: bool) -> np.ndarray:
        p = suffixes[suffixes > 0] - 1
        return p[smaller[p] == want_smaller]

    for c in range(symbols):
        start, wave = heads[c], out[heads[c]:larger_end[c]]
        later = []
        while len(wave):
            p = before(wave, False)
            own = s[p] == c
            wave = p[own]
            later.append(p[~own])
            out[larger_end[c]:larger_end[c] + len(wave)] = wave
            larger_end[c] += len(wave)
        if len(later) > 1:  # in the order in which the suffixes stand
            p = before(out[start:larger_end[c]], False)
            later = [p[s[p] != c]]
        p = np.concatenate([*later, before(by_symbol[seed_at[c]:seed_at[c + 1]], False)])
        p = p[np.argsort(s[p].astype(np.uint16), kind="stable")]
        for t, first, last in _groups(s[p]):
            out[larger_end[t]:larger_end[t] + last - first] = p[first:last]
            larger_end[t] += last - first
    smaller_start = ends.copy()
    for c in range(symbols - 1, -1, -1):
        wave = out[smaller_start[c]:ends[c]][::-1]
        while len(wave):
            p = before(wave, True)
            wave = p[s[p] == c]
            smaller_start[c] -= len(wave)
            out[smaller_start[c]:smaller_start[c] + len(wave)] = wave[::-1]
        if c == 0:
            out[0] = n - 1
            smaller_start[0] = 0
        p = before(np.concatenate([out[heads[c]:larger_end[c]], out[smaller_start[c]:ends[c]]])[::-1], True)
        p = p[s[p] != c]
        p = p[np.argsort(s[p].astype(np.uint16), kind="stable")]
        for t, first, last in _groups(s[p]):
            smaller_start[t] -= last - first
            out[smaller_start[t]:smaller_start[t] + last - first] = p[first:last][::-1]
    return out


def _groups(sorted_symbols: np.ndarray) -> Iterator[tuple[int, int, int]]:
    if len(sorted_symbols):
        cuts = [0, *(np.flatnonzero(np.diff(sorted_symbols)) + 1).tolist(), len(sorted_symbols)]
        for first, last in zip(cuts, cuts[1:]):
            yield int(sorted_symbols[first]), first, last


def _by_doubling(s: np.ndarray) -> np.ndarray:
    """Suffix array of a string with a large alphabet: rank pairs of halves that double in length.

    A suffix's rank is the place where its group of equals starts; only groups of several are sorted again.
    """
    n, k = len(s), 2
    key = s.astype(np.int64) * (int(s.max()) + 1)
    key[:-1] += s[1:]
    rank, open_ = np.zeros(n, np.int64), np.arange(n)
    while len(open_):
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        at, old = np.arange(len(open_)), rank[open_]
        start = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
        new = np.append(True, key[1:] != key[:-1])
        rank[open_] = np.maximum.accumulate(np.where(new, old + at - start, 0))
        open_ = open_[~(new & np.append(new[1:], True))]
        key = rank[open_] * n + rank[np.minimum(open_ + k, n - 1)]
        k *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


def common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Permuted common prefixes: for each suffix, in text order, its common length with the one sorted before it.

    Where both are preceded by the same symbol the length is one less than the previous suffix's; only the
    others are compared.
    """
    n = len(s)
    above = np.empty(n, np.int64)
    above[order[1:]] = order[:-1]
    above[order[0]] = -1
    compare = np.flatnonzero((np.arange(n) == 0) | (above <= 0) | (s[np.arange(n) - 1] != s[above - 1]))
    lengths = np.zeros(len(compare), np.int64)
    compared = np.flatnonzero(above[compare] >= 0)
    # The closing 0 occurs once, so suffixes differ before either ends.  Bytes are compared eight at a time first.
    steps = [(1, s)]
    if s.dtype == np.uint8:
        padded = np.append(s, np.zeros(8, np.uint8))
        steps.insert(0, (8, np.ndarray(n, np.uint64, padded, strides=(1,))))
    for step, symbols in steps:
        a, b, left = compare[compared], above[compare[compared]], compared
        a, b = a + lengths[left], b + lengths[left]
        while len(left):
            same = symbols[a] == symbols[b]
            left, a, b = left[same], a[same] + step, b[same] + step
            lengths[left] += step
    last = np.searchsorted(compare, np.arange(n), side="right") - 1
    return np.maximum(0, lengths[last] - (np.arange(n) - compare[last]))


def repeated_windows(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, which of its windows of ``length`` bytes also start elsewhere in these texts."""
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8) + np.uint8(2)  # UTF-8 ends at 0xF4
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    joined[ends] = 1
    s = np.append(joined, np.uint8(0))
    order = suffix_array(s)
    shared = common_prefixes(s, order)
    below = np.zeros(len(s), np.int64)
    below[order[:-1]] = shared[order[1:]]
    twice = np.maximum(shared, below) >= length
    return [twice[end - len(t):end - length + 1] for t, end in zip(texts, ends)]


def _marks(fingerprints: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the fingerprints' places set."""
    place = F.pmod("fingerprint", F.lit(MARKS))
    maps = (fingerprints.select(place.alias("place")).groupBy(F.shiftright("place", 15).alias("map"))
            .agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")))
    marks = np.zeros((MARKS >> 15, 4096), np.uint8)
    for r in maps.toLocalIterator():
        marks[r["map"]] = np.frombuffer(r["bits"], np.uint8)
    return marks.reshape(-1)


def count_windows(segments: DataFrame, length: int) -> DataFrame:
    """Windows that occur twice in ``segments`` (digest, content, n: how often it occurs), as ``digest`` and ``runs``.

    Each window is known by a 128-bit hash, so the rows of one fingerprint need not meet in one task.
    """
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, content, n in zip(*(c.to_pylist() for c in batch.columns)):
                for first in range(0, len(content) - length + 1, 1 << 16):
                    starts = range(first, min(first + (1 << 16), len(content) - length + 1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([xxhash.xxh3_128_digest(content[i:i + length]) for i in starts], pa.binary()),
                         pa.array([digest] * len(starts), pa.binary()), pa.array(starts, pa.int32()),
                         pa.array([n] * len(starts), pa.int64())], ["window", "digest", "start", "n"])

    distinct = segments.groupBy("digest").agg(F.first("content").alias("content"), F.sum("n").alias("n"))
    spark = segments.sparkSession
    windows = materialize(distinct.mapInArrow(hash_windows, "window binary, digest binary, start int, n long"),
                          spark, "single_windows")
    # Written out, so that the join can split the rows of a very common window.
    twice = materialize(windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window"),
                        spark, "repeated_single_windows")
    found = (windows.join(twice, "window", "left_semi").groupBy("digest")
             .agg(F.sort_array(F.collect_list("start")).alias("at")))
    opens = F.filter("at", lambda x, i: F.coalesce(F.get("at", i - 1) < x - 1, F.lit(True)))
    closes = F.filter("at", lambda x, i: F.coalesce(F.get("at", i + 1) > x + 1, F.lit(True)))
    return found.select("digest", F.zip_with(opens, closes, lambda a, b: F.struct(a.alias("first"), b.alias("last"))).alias("runs"))


def find_repeated(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Windows of ``text`` that start at two places or more: ``key`` (MD5 of the text) and ``runs`` of window starts."""
    spark = docs.sparkSession

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in common.slices(batch, "text"):
                found = [smallest_places(np.frombuffer((t or "").encode(), np.uint8), length)
                         for t in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["fingerprint"])

    repeated = materialize(docs.select("text").mapInArrow(fingerprint, "fingerprint long").groupBy("fingerprint").count()
                           .where("count > 1").select("fingerprint"), spark, "repeated_fingerprints")
    marks = spark.sparkContext.broadcast(_marks(repeated))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in common.slices(batch, "text", 2 << 20):
                rows, known = [], {}
                for text in part.column(0).to_pylist():
                    raw = (text or "").encode()
                    print_, first, last = segments(np.frombuffer(raw, np.uint8), length)
                    place = print_ % np.uint64(MARKS)
                    hit = np.flatnonzero(marks.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                    key = hashlib.md5(raw).digest() if len(hit) else b""
                    for f, a, b in zip(print_[hit].view(np.int64).tolist(), first[hit].tolist(), last[hit].tolist()):
                        content = raw[a:b + length]
                        digest = xxhash.xxh3_128_digest(content)
                        if digest in known:
                            rows[known[digest]][5] += 1
                            rows.append([f, digest, key, a, None, 0])
                        else:
                            known[digest] = len(rows)
                            rows.append([f, digest, key, a, content, 1])
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["fingerprint", "digest", "key", "start", "content", "n"]
    types = [pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.int32()]
    cuts = materialize(docs.select("text").mapInArrow(
        cut, "fingerprint long, digest binary, key binary, start int, content binary, n int"), spark, "repeated_segments")

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sorted_shard() -> pa.RecordBatch:
            windows = repeated_windows([c for c, _ in shard.values()], length)
            runs = [[(0, len(w) - 1)] if n > 1 else _runs(w) for (_, n), w in zip(shard.values(), windows)]
            return pa.RecordBatch.from_arrays(
                [pa.array(list(shard), pa.binary()), pa.array([[{"first": a, "last": b} for a, b in r] for r in runs], run_type)],
                ["digest", "runs"])

        shard, size, now = {}, 0, None
        for batch in batches:
            for f, digest, content, n in zip(*(c.to_pylist() for c in batch.columns)):
                if f != now and size > shard_bytes:
                    yield sorted_shard()
                    shard, size = {}, 0
                now = f
                if digest in shard:
                    shard[digest] = content, shard[digest][1] + n
                else:
                    shard[digest] = content, n
                    size += len(content)
        if shard:
            yield sorted_shard()

    run_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    found = cuts.where("content is not null").select("fingerprint", "digest", "content", "n")
    large = materialize(found.groupBy("fingerprint").agg(F.sum(F.length("content")).alias("bytes"))
                        .where(F.col("bytes") > shard_bytes).select("fingerprint"), spark, "large_shards")
    counted = None
    if not large.isEmpty():
        # The bitmap may name a few small shards too; either way finds the same windows.
        found = common.mark_possible(found, "fingerprint", large, "large")
        counted = count_windows(found.where("large").select("digest", "content", "n"), length)
        found = found.where("not large").drop("large")
    runs = (found.repartition("fingerprint").sortWithinPartitions("fingerprint")
            .mapInArrow(sort_shards, "digest binary, runs array<struct<first:int,last:int>>").where(F.size("runs") > 0))
    runs = materialize(runs.unionByName(counted) if counted is not None else runs, spark, "repeated_windows")
    return (cuts.select("digest", "key", "start").distinct().join(runs, "digest")
            .select("key", F.explode("runs").alias("r"), "start")
            .groupBy("key").agg(F.collect_list(F.struct((F.col("start") + F.col("r.first")).alias("first"),
                                                        (F.col("start") + F.col("r.last")).alias("last"))).alias("runs")))


def _runs(mask: np.ndarray) -> list[tuple[int, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return list(zip(edge[::2].tolist(), (edge[1::2] - 1).tolist()))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that also start anywhere else.

    Returns ``id``, ``n_bytes``, ``kept`` (what is left, as bytes) and ``removed`` (maximal runs of removed bytes as start and
    end).  All occurrences go, the first too.  Null texts count as empty; repeated rows count as repeated documents.
    """
    docs = common.columns(docs, id=id_col, text=text_col).withColumn("text", F.coalesce("text", F.lit("")))
    runs = materialize(find_repeated(docs, length, shard_bytes), docs.sparkSession, "repeated_strings")
    removed = "array<struct<start:int,end:int>>"
    marked = common.mark_possible(docs.withColumn("key", F.unhex(F.md5("text"))), "key", runs.select("key"), "touched")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in common.slices(batch, "text"):
                kept, gone = [], []
                for text, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    raw, merged = text.encode(), []
                    for r in sorted(found or (), key=lambda r: r["first"]):
                        if merged and r["first"] <= merged[-1]["end"]:
                            merged[-1]["end"] = max(merged[-1]["end"], r["last"] + length)
                        else:
                            merged.append({"start": r["first"], "end": r["last"] + length})
                    edges = [0, *(x for m in merged for x in (m["start"], m["end"])), len(raw)]
                    kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    gone.append(merged)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(len, map(str.encode, part.column(1).to_pylist())), pa.int64()),
                                                  pa.array(kept, pa.binary()), pa.array(gone, gone_type)],
                                                 ["id", "n_bytes", "kept", "removed"])

    gone_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kind = docs.schema["id"].dataType.simpleString()
    touched = (marked.where("touched").join(runs, "key", "left").select("id", "text", "runs")
               .mapInArrow(cut, f"id {kind}, n_bytes long, kept binary, removed {removed}"))
    whole = marked.where("not touched").select("id", F.octet_length("text").cast("long").alias("n_bytes"),
                                               F.col("text").cast("binary").alias("kept"), F.array().cast(removed).alias("removed"))
    return touched.unionByName(whole)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere byte for byte, and a digest of what is left."""
    left = remove_repeated_bytes(common.table(spark, data_dir, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
