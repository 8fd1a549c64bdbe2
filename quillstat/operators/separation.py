"""How well single measurements tell two classes apart: the share of ordered pairs, from running counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.operators.profiling import long_form
from quillstat.session import broadcast_if_small, cut_lineage


def class_separation(df: DataFrame, measures: Sequence[str], label: str, levels: Sequence[str]) -> DataFrame:
    """``(measurement, class_a, class_b, n_a, n_b, separation)`` for every measurement and two of the classes ``levels``.

    ``separation`` is the share of pairs of one row of each class in which the row of ``class_b`` has the greater value;
    equal values count half. No pairs are formed: each value needs only the number of smaller ones of the other class.
    These are running counts over value ranges, one range in a task, that start at the totals of the ranges before.
    Null measurements take no part.
    """
    counts = [F.count_if(F.col(label) == level).alias(f"_n{i}") for i, level in enumerate(levels)]
    values = long_form(df, [label], measures, "measurement", "value").where("value is not null")
    values = values.groupBy("measurement", "value").agg(*counts).repartitionByRange("measurement", "value")
    values = cut_lineage(values.withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy("measurement").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = values.groupBy("measurement", "_range").agg(*(F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(levels))))
    starts = totals.select(
        "measurement", "_range", *(F.coalesce(F.sum(f"_n{i}").over(before), F.lit(0)).alias(f"_start{i}") for i in range(len(levels)))
    )
    within = Window.partitionBy("measurement", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.join(broadcast_if_small(starts), ["measurement", "_range"]).select(
        "measurement",
        *(f"_n{i}" for i in range(len(levels))),
        *((F.col(f"_start{i}") + F.coalesce(F.sum(f"_n{i}").over(within), F.lit(0))).alias(f"_below{i}") for i in range(len(levels))),
    )
    pairs = [
        F.struct(
            F.lit(levels[a]).alias("class_a"), F.lit(levels[b]).alias("class_b"), F.col(f"_n{a}").alias("a"), F.col(f"_n{b}").alias("b"),
            (F.col(f"_n{b}") * (F.col(f"_below{a}") + F.col(f"_n{a}") / 2)).alias("greater"),
        )
        for a in range(len(levels))
        for b in range(a + 1, len(levels))
    ]
    each = F.inline(F.array(*pairs) if pairs else F.expr(
        "cast(array() as array<struct<class_a: string, class_b: string, a: long, b: long, greater: double>>)"
    ))
    summed = ranked.select("measurement", each).groupBy("measurement", "class_a", "class_b")
    summed = summed.agg(F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.sum("greater").alias("_greater")).where("n_a > 0 and n_b > 0")
    return summed.select("measurement", "class_a", "class_b", "n_a", "n_b", (F.col("_greater") / F.col("n_a") / F.col("n_b")).alias("separation"))
