"""Distributed ranking helpers.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  These helpers rank over the whole table with a range-partitioned sort
instead: each partition numbers its own rows, and a small table of partition
sizes (one row per partition, bounded by the shuffle partition count) turns
local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.plans.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def dense_rank_by(df: DataFrame, value: str, descending: bool = True, name: str = "rank") -> DataFrame:
    """Add ``name``: the dense rank of ``value`` over all rows (1 = highest when
    ``descending``).  Equal values share a rank; NULL values rank last."""
    order: Column = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    distinct = df.select(value).distinct().orderBy(order)
    # Row ids depend on how the sort split the rows, so the numbered table is
    # checkpointed: both uses below (and any recomputation after a lost
    # executor) then see the same numbers.
    checkpoint_root(df.sparkSession)
    numbered = distinct.withColumn("_id", F.monotonically_increasing_id()).select(
        value,
        F.shiftright("_id", _LOCAL_BITS).alias("_part"),
        (F.col("_id").bitwiseAND((1 << _LOCAL_BITS) - 1)).alias("_local"),
    ).checkpoint()
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    ranks = (numbered.join(F.broadcast(offsets), "_part")
             .select(value, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
                     .cast("int").alias(name)))
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "left").drop(ranks[value])


def grouped_quantiles(df: DataFrame, group: str, value: str, fractions: list[float], name: str = "quantiles") -> DataFrame:
    """Exact quantiles of ``value`` per ``group``, interpolated between
    neighbours, with the group's row count ``n``, ``least`` and ``greatest`` value.

    Equal values are counted before the shuffle and then sorted by group and
    value over all tasks, so that a group which holds a third of all rows is
    spread like any other.  Running counts within each part and the sizes of the
    parts before it give every value its rank.  Rows without a value are left
    out; those without a group form one.
    """
    checkpoint_root(df.sparkSession)
    counts = (df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("_group"), F.col(value).alias("_value"))
              .agg(F.count(F.lit(1)).alias("_n")))
    # Checkpointed, since the sort may deal rows to other parts when it is run again.
    placed = (counts.repartitionByRange("_group", "_value").withColumn("_part", F.spark_partition_id())
              .select(F.struct("_group").alias("_g"), "_value", "_n", "_part").checkpoint())
    parts = placed.groupBy("_g", "_part").agg(F.sum("_n").alias("_size"), F.min("_value").alias("_least"),
                                              F.max("_value").alias("_greatest"))
    of_group = Window.partitionBy("_g")
    before = F.sum("_size").over(of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_g", "_part", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_size").over(of_group).alias("n"),
                         F.min("_least").over(of_group).alias("least"), F.max("_greatest").over(of_group).alias("greatest"))
    running = F.sum("_n").over(Window.partitionBy("_g", "_part").orderBy("_value"))
    ranked = placed.withColumn("_running", running).join(parts, ["_g", "_part"]).withColumn("_end", F.col("_before") + F.col("_running"))

    def at(rank: Column) -> Column:
        """The value with this rank, counted from 0."""
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("_value")))

    found = []
    for i, fraction in enumerate(fractions):
        place = (F.col("n") - 1) * F.lit(fraction)
        found += [at(F.floor(place)).alias(f"_low{i}"), at(F.ceil(place)).alias(f"_high{i}")]
    per_group = ranked.groupBy("_g", "n", "least", "greatest").agg(*found)
    quantiles = []
    for i, fraction in enumerate(fractions):
        place = (F.col("n") - 1) * F.lit(fraction)
        part = place - F.floor(place)
        quantiles.append(F.when(part == 0, F.col(f"_low{i}")).otherwise((1 - part) * F.col(f"_low{i}") + part * F.col(f"_high{i}")))
    return per_group.select(F.col("_g._group").alias(group), "n", "least", "greatest", F.array(*quantiles).alias(name))
