"""Small helpers shared by the corpus operators: tables, words, and Arrow batches."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a longest run of ASCII digits, ASCII letters (lower-cased) and non-ASCII characters.
# In UTF-8 every byte of a non-ASCII character is above 0x7F, so words can be cut from bytes.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F else 0x20
    for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes, lower-casing A-Z only; none for null."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def columns(df: DataFrame, **named: str) -> DataFrame:
    """Only the named columns, under the given new names; other columns never reach an operator."""
    return df.select(*[F.col(f"`{old}`").alias(new) for new, old in named.items()])


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added while a column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20):
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes`` at most (one row at least)."""
    lengths = pc.binary_length(batch.column(column)).to_pylist()
    start = size = 0
    for i, n in enumerate(lengths):
        n = n or 0
        if i > start and size + n > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)


def mark_possible(rows: DataFrame, key: str, keys: DataFrame, flag: str, bits: int = 1 << 26) -> DataFrame:
    """Add a boolean ``flag``: whether ``key`` may occur in the single column of ``keys``.

    True for all that do and for few others.  The keys are marked in a bitmap of fixed size (8 MB by default),
    which alone is broadcast.  Part large rows with it before a join that would shuffle them; the join then
    decides exactly.  Null keys are never marked.
    """
    place = F.pmod(F.xxhash64(F.col(keys.columns[0])), F.lit(bits))
    maps = (keys.select(place.alias("place")).groupBy(F.shiftright("place", 15).alias("_map"))
            .agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("_bits")))
    placed = rows.withColumn("_place", F.pmod(F.xxhash64(key), F.lit(bits)))
    found = placed.join(F.broadcast(maps), F.shiftright("_place", 15) == F.col("_map"), "left")
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_place % 32768 div 8 + 1 as int), 1)")), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1, F.lit(False)) & F.col(key).isNotNull()
    return found.select(*rows.columns, held.alias(flag))


def possible_matches(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` may occur in ``keys``: all that do, and few others."""
    return mark_possible(rows, key, keys, "_possible").where("_possible").drop("_possible")
