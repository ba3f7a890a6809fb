"""Ordered scans within a group (running numbers and totals, previous row, fills) that survive hot groups.

A plain ``Window.partitionBy(series).orderBy(date, id)`` sends a whole series
to one task, and one series may hold a large share of all rows.  These helpers
sort all rows by group, date and ties into ranges of about equal size instead,
and write them once with the number of their range:

1. a window partitioned by ``(keys, range)`` scans the rows of one range, so no
   task holds more than one range, however large a series or a single date is;
2. a per-``(keys, range)`` aggregate (partial, map-side combined) summarises
   each range, and a window over those summaries carries counts and values on.
   A series has at most as many of them as there are ranges;
3. the summaries are joined back on ``(keys, range)``.

Undated rows sort last.  A null key is a value like any other when sorting, but
gets nothing carried over; callers decide what such rows return.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from adoptcast.session import materialize

FAR_FUTURE = _dt.date(9999, 12, 31)
_R = "_range"


def all_present(keys) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _place(date: str, ties) -> list[Column]:
    """What rows are ordered by within a group."""
    return [F.coalesce(F.col(date), F.lit(FAR_FUTURE)), *[F.col(t) for t in ties]]


def in_ranges(df: DataFrame, keys, order) -> DataFrame:
    """``df`` written once in the order of ``keys`` and ``order``, with the number of each row's range."""
    ranged = df.repartitionByRange(*[F.col(k) for k in keys], *order).withColumn(_R, F.spark_partition_id())
    return materialize(ranged, df.sparkSession, "ranges")


def _windows(keys, order):
    """Windows over the rows of one range, over a group's ranges, and over its earlier ranges only."""
    ranges = Window.partitionBy(*keys).orderBy(_R)
    return (Window.partitionBy(*keys, _R).orderBy(*order), ranges,
            ranges.rowsBetween(Window.unboundedPreceding, -1))


def running_total(df: DataFrame, keys, order, amount: str, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    ``order`` columns must tell the rows of a group apart; the keys must not be null.
    """
    order = [F.col(c) for c in order]
    x = in_ranges(df, keys, order)
    rows, _, earlier = _windows(keys, order)
    x = x.withColumn("_local", F.sum(amount).over(rows.rowsBetween(Window.unboundedPreceding, -1)))
    per_range = x.groupBy(*keys, _R).agg(F.sum(amount).alias("_sum"))
    per_range = per_range.withColumn("_offset", F.sum("_sum").over(earlier)).drop("_sum")
    zero = F.lit(0)
    return (x.join(per_range, on=[*keys, _R], how="inner")
            .withColumn(name, F.coalesce("_local", zero) + F.coalesce("_offset", zero)).drop("_local", "_offset", _R))


def running_number(df: DataFrame, keys, date: str, ties, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row within its group, ordered by date then ties."""
    order = _place(date, ties)
    x = in_ranges(df, keys, order)
    rows, _, earlier = _windows(keys, order)
    x = x.withColumn("_local", F.row_number().over(rows))
    per_range = x.groupBy(*keys, _R).agg(F.count(F.lit(1)).alias("_n"))
    per_range = per_range.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    out = x.join(per_range, on=[*keys, _R], how="inner")
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop("_local", "_offset", _R)


def previous_row(df: DataFrame, keys, date: str, ties, carry, name: str = "prev") -> DataFrame:
    """Add ``name``: a struct of the ``carry`` columns of the previous row in the group, or null."""
    order = _place(date, ties)
    x = in_ranges(df, keys, order)
    rows, ranges, _ = _windows(keys, order)
    row = F.struct(*[F.col(c) for c in carry])
    x = x.withColumn("_prev_local", F.lag(row).over(rows))
    per_range = x.groupBy(*keys, _R).agg(F.max_by(row, F.struct(*order)).alias("_last"))
    per_range = per_range.withColumn("_prev_last", F.lag("_last").over(ranges)).drop("_last")
    out = x.join(per_range, on=[*keys, _R], how="inner")
    return out.withColumn(name, F.coalesce("_prev_local", "_prev_last")).drop("_prev_local", "_prev_last", _R)


def forward_fill(df: DataFrame, keys, date: str, ties, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` or, when null, the latest earlier non-null value of the group.

    Rows with a null key belong to no group and get null.
    """
    order = _place(date, ties)
    x = in_ranges(df, keys, order)
    rows, _, earlier = _windows(keys, order)
    x = x.withColumn("_local", F.last(value, ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, 0)))
    known = F.when(F.col(value).isNotNull(), F.struct(*order))
    per_range = x.where(all_present(keys)).groupBy(*keys, _R).agg(F.max_by(F.col(value), known).alias("_last_known"))
    per_range = per_range.withColumn("_carry", F.last("_last_known", ignorenulls=True).over(earlier)).drop("_last_known")
    out = x.join(per_range, on=[*keys, _R], how="left")
    return out.withColumn(name, F.when(all_present(keys), F.coalesce("_local", "_carry"))).drop("_local", "_carry", _R)


def interpolate_by_position(df: DataFrame, keys, date: str, ties, value: str, name: str) -> DataFrame:
    """Add ``name``: nulls filled on straight lines between known neighbours by row position.

    Leading nulls stay null, trailing nulls take the last known value, known
    values are unchanged.
    """
    order = _place(date, ties)
    x = in_ranges(df, keys, order)
    known = F.col(value).isNotNull()
    rows, _, before = _windows(keys, order)
    so_far = rows.rowsBetween(Window.unboundedPreceding, 0)
    from_here = (Window.partitionBy(*keys, _R).orderBy(*[c.desc() for c in order])
                 .rowsBetween(Window.unboundedPreceding, 0))
    x = x.withColumn("_local", F.row_number().over(rows))
    mark = F.when(known, F.struct(F.col("_local").alias("p"), F.col(value).alias("v")))
    x = (x.withColumn("_prev_local", F.last(mark, ignorenulls=True).over(so_far))
          .withColumn("_next_local", F.last(mark, ignorenulls=True).over(from_here)))
    known_place = F.when(known, F.col("_local"))
    per_range = x.groupBy(*keys, _R).agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(mark, known_place).alias("_last_known"),
        F.min_by(mark, known_place).alias("_first_known"))
    after = Window.partitionBy(*keys).orderBy(F.col(_R).desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))

    def shifted(c):
        return F.when(F.col(c).isNotNull(),
                      F.struct((F.col(c + ".p") + F.col("_offset")).alias("p"), F.col(c + ".v").alias("v")))

    per_range = (per_range.withColumn("_lk", shifted("_last_known")).withColumn("_fk", shifted("_first_known"))
                 .withColumn("_carry_prev", F.last("_lk", ignorenulls=True).over(before))
                 .withColumn("_carry_next", F.last("_fk", ignorenulls=True).over(after))
                 .select(*keys, _R, "_offset", "_carry_prev", "_carry_next"))
    out = x.join(per_range, on=[*keys, _R], how="inner")
    pos = F.col("_local") + F.col("_offset")
    prev = F.coalesce(shifted("_prev_local"), F.col("_carry_prev"))
    nxt = F.coalesce(shifted("_next_local"), F.col("_carry_next"))
    out = out.withColumn("_prev", prev).withColumn("_next", nxt).withColumn("_pos", pos)
    filled = (F.when(known, F.col(value))
              .when(F.col("_prev").isNull(), F.lit(None).cast("double"))
              .when(F.col("_next").isNull(), F.col("_prev.v"))
              .otherwise(F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v"))
                         * (F.col("_pos") - F.col("_prev.p")) / (F.col("_next.p") - F.col("_prev.p"))))
    return (out.withColumn(name, filled)
            .drop("_local", "_prev_local", "_next_local", "_offset", "_carry_prev", "_carry_next",
                  "_prev", "_next", "_pos", _R))
