"""Adoption panel: yearly share of each nation's customers who have placed an order of a priority.

This turns the order tables into indicator series, one per (nation, indicator),
so the trend and forecast operators can run on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Order priority and the indicator code its adoption series is reported under.
PRIORITY_INDICATORS = (
    ("1-URGENT", "ACC_OWNERSHIP"),
    ("2-HIGH", "ACC_MM_ACCOUNT"),
    ("3-MEDIUM", "USG_DIGITAL_PAYMENT"),
    ("4-NOT SPECIFIED", "EN_SMARTPHONE"),
    ("5-LOW", "INF_AGENTS"),
)


def _indicator_of(priority):
    expr = None
    for p, code in PRIORITY_INDICATORS:
        expr = F.when(priority == p, code) if expr is None else expr.when(priority == p, code)
    return expr


def adoption_panel(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                   first_year: int = 1995, last_year: int = 2001) -> DataFrame:
    """Series points ``(entity_code, indicator_code, record_id, observation_date, value_numeric)``.

    For each year end, the value is 100 * customers of the nation with an order
    of that priority dated on or before it / customers of the nation.  Each
    customer counts once, from the year of its first such order: first dates
    are a partial aggregate per (customer, priority), and each first date adds
    to every later year through a short explode, with no range join.
    """
    codes = F.array(*[F.lit(c) for _, c in PRIORITY_INDICATORS])
    years = F.sequence(F.lit(first_year), F.lit(last_year))
    firsts = (orders.select("o_custkey", F.to_date("o_orderdate").alias("d"),
                            _indicator_of(F.col("o_orderpriority")).alias("indicator_code"))
              .where(F.col("indicator_code").isNotNull() & F.col("d").isNotNull())
              .groupBy("o_custkey", "indicator_code").agg(F.year(F.min("d")).alias("first_year"))
              .where(F.col("first_year") <= last_year))
    cust = customer.select(F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("n_nationkey"))
    adopters = (firsts.join(cust, on="o_custkey", how="inner")
                .groupBy("n_nationkey", "indicator_code", "first_year").agg(F.count(F.lit(1)).alias("k"))
                .withColumn("year", F.explode(F.sequence(F.greatest(F.col("first_year"), F.lit(first_year)),
                                                         F.lit(last_year))))
                .groupBy("n_nationkey", "indicator_code", "year").agg(F.sum("k").alias("adopters")))
    sizes = cust.groupBy("n_nationkey").agg(F.count(F.lit(1)).alias("customers"))
    grid = (sizes.join(nation.select("n_nationkey", "n_name"), on="n_nationkey", how="inner")
            .withColumn("indicator_code", F.explode(codes)).withColumn("year", F.explode(years)))
    x = grid.join(adopters, on=["n_nationkey", "indicator_code", "year"], how="left")
    return x.select(
        F.col("n_name").alias("entity_code"), "indicator_code",
        F.concat_ws("|", "n_name", "indicator_code", F.col("year").cast("string")).alias("record_id"),
        F.make_date(F.col("year"), F.lit(12), F.lit(31)).alias("observation_date"),
        (100.0 * F.coalesce(F.col("adopters"), F.lit(0)) / F.col("customers")).alias("value_numeric"),
    )
