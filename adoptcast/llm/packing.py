"""Packing of tokenised documents into training sequences of one window length.

Every task cuts full windows off its documents and collects what remains.  For a buffer of remainders it
enumerates shallow combinations of lengths that fill a window exactly, solves how often to use each by
non-negative least squares against the histogram of lengths, rounds, and packs the rest greedily,
cutting a remainder where a window ends.  Nothing is shuffled, and memory is bounded by the buffer.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptcast.llm import common

WINDOW = 1024
BUFFER = 8192  # remainders that are packed together
END_ID = 0  # closes each document

_PIECE = {"start": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}


# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def text_encoder(ranks: str):
    """An encoder from a rank file's content: one base64 token and its id per line."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=SPECIAL,
                             mergeable_ranks={base64.b64decode(token): int(i) for token, i in pairs})


# A run of white space that the splitting expression would need too much memory for.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def encode(encoder, text: str) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit integers."""
    parts, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        # White space is one piece, but for its last character where a text follows: that belongs to the next piece.
        end = run.end() - (run.end() < len(text))
        parts += [encoder.encode_to_numpy(text[start:run.start()], allowed_special="all"),
                  encoder._encode_single_piece(text[run.start():end])]
        start = end
    parts.append(encoder.encode_to_numpy(text[start:], allowed_special="all"))
    return b"".join(np.asarray(p).astype("<u4").tobytes() for p in parts)


def filling_combinations(histogram: np.ndarray, window: int, most: int = 2048) -> list[tuple[int, ...]]:
    """Pairs of present lengths that fill a window, and triples of those lengths that pairs leave over.

    Of the triples the ``most`` best supplied are enough: what they leave is packed greedily.
    """
    present = np.flatnonzero(histogram)
    pairs = [(a, window - a) for a in present.tolist() if 2 * a <= window and histogram[window - a]]
    spare = histogram.copy()
    for a, b in pairs:
        n = spare[a] // 2 if a == b else min(spare[a], spare[b])
        spare[a] -= n
        spare[b] -= n
    over = np.flatnonzero(spare)
    a, b = np.meshgrid(over, over, indexing="ij")
    c = window - a - b
    fits = (a <= b) & (b <= c)
    a, b, c = a[fits], b[fits], c[fits]
    supply = np.minimum(np.minimum(spare[a], spare[b]), spare[c])
    best = np.argsort(-supply, kind="stable")[:most]
    best = best[supply[best] > 0]
    return pairs + list(zip(a[best].tolist(), b[best].tolist(), c[best].tolist()))


def non_negative_counts(combinations: list[tuple[int, ...]], histogram: np.ndarray, sweeps: int = 20) -> list[float]:
    """Non-negative least squares by coordinate descent: how often each combination explains the histogram best."""
    left = histogram.astype(float).tolist()
    counts = [0.0] * len(combinations)
    squares = [sum(c.count(x) for x in c) for c in combinations]
    for _ in range(sweeps):
        moved = 0.0
        for j, c in enumerate(combinations):
            step = max(-counts[j], sum(left[x] for x in c) / squares[j])
            if step:
                counts[j] += step
                moved += abs(step)
                for x in c:
                    left[x] -= step
        if moved < 0.5:
            break
    return counts


def pack_lengths(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (item, start, length); all but the last are full, and every item is used up."""
    histogram = np.bincount(lengths, minlength=window + 1)
    by_length: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        by_length.setdefault(n, []).append(i)
    packed = []
    combinations = filling_combinations(histogram, window)
    for c, n in zip(combinations, non_negative_counts(combinations, histogram)):
        for _ in range(round(n)):
            if any(len(by_length[x]) < c.count(x) for x in c):
                break
            packed.append([(by_length[x].pop(), 0, x) for x in c])
    # Greedy: always the longest rest that fits; where none fits, the shortest is cut at the window's end.
    rest = sorted((n, i, 0) for n, items in by_length.items() for i in items)
    now, room = [], window
    while rest:
        at = bisect_right(rest, (room, len(lengths), 0)) - 1
        n, i, start = rest.pop(max(at, 0))
        if n > room:
            insort(rest, (n - room, i, start + room))
            n = room
        now.append((i, start, n))
        room -= n
        if not room:
            packed.append(now)
            now, room = [], window
    return packed + [now] if now else packed


def cut_to_powers(places: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """An unfilled window as sequences whose lengths are powers of two, largest first: these need no padding."""
    total, out, left = sum(n for *_, n in places), [], places[::-1]
    for bit in reversed(range(total.bit_length())):
        if total >> bit & 1:
            room, sequence = 1 << bit, []
            while room:
                item, start, n = left.pop()
                if n > room:
                    left.append((item, start + room, n - room))
                    n = room
                sequence.append((item, start, n))
                room -= n
            out.append(sequence)
    return out


def pack_documents(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, buffer: int = BUFFER) -> DataFrame:
    """Cut all documents into pieces and lay the pieces out in sequences of ``window`` tokens.

    Returns per piece: ``id``, ``start`` (tokens of its document before it), ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Only a partition's last
    sequences are shorter than the window; their lengths are powers of two.  Null and empty texts are one closing id; repeated documents are
    packed one by one; an empty table gives no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[id_col].dataType.simpleString()
    source = common.columns(docs, id=id_col, text=text_col)
    close = np.array([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        next_sequence = TaskContext.get().partitionId() << 33
        rest: list[tuple] = []  # id, start, ids, doc_tokens
        out: list[tuple] = []

        def put(pieces: list[tuple]) -> None:
            nonlocal next_sequence
            offset = 0
            for i, start, ids, total in pieces:
                out.append((i, start, ids, total, next_sequence, offset))
                offset += len(ids) // 4
            next_sequence += 1

        def pack_rest(final: bool) -> None:
            nonlocal rest
            items, rest = rest, []
            for places in pack_lengths([len(x[2]) // 4 for x in items], window):
                full = sum(n for *_, n in places) == window
                for sequence in [places] if full or not final else cut_to_powers(places):
                    pieces = [(items[k][0], items[k][1] + a, items[k][2][4 * a:4 * (a + n)], items[k][3]) for k, a, n in sequence]
                    if final or full:
                        put(pieces)
                    else:
                        rest = pieces

        def written() -> pa.RecordBatch:
            columns = list(zip(*out))
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, t) for c, t in zip(columns[1:], _PIECE.values()))],
                ["id", *_PIECE])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for part in common.slices(batch, "text"):
                for i, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encode(encoder, text or "") + close
                    total = len(ids) // 4
                    full = total - total % window
                    for start in range(0, full, window):
                        put([(i, start, ids[4 * start:4 * (start + window)], total)])
                    if full < total:
                        rest.append((i, full, ids[4 * full:], total))
                    if len(rest) >= buffer:
                        pack_rest(False)
                if out:
                    yield written()
        if rest:
            pack_rest(True)
        if out:
            yield written()

    return source.mapInArrow(
        pack, f"id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file's content; the folder defaults to ``TOKENIZER_DIR``.  Tasks get the content, not the path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = pack_documents(common.table(spark, data_dir, "documents"), read_ranks())
    return pieces.select(F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
