"""Exact percentiles that scale with hot groups.

A plain per-group sort or value list puts a whole group in one task; with
one user type holding most trips that is most of the data.  Instead the
values are first *counted* per (group, value) -- a hash aggregate with a
partial step in every task -- and the percentile is found by a running
count over the distinct values of each group.  A group's work is bounded by
its number of distinct values (for whole-second durations, at most one
day's worth of seconds), not by its number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: dict[str, int],
    count_name: str | None = None,
) -> DataFrame:
    """Smallest value ``v`` per group with at least ``p`` percent of values ``<= v``.

    ``percents`` maps output names to whole percentages, e.g.
    ``{"p50": 50, "p90": 90}``.  NULL values are ignored.  With
    ``count_name`` the group's number of values is returned too.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys,
        value,
        F.sum("_c").over(w_cum).alias("_cum"),
        F.sum("_c").over(w_all).alias("_n"),
    )
    aggs = []
    for name, p in percents.items():
        hit = F.col("_cum") * 100 >= F.col("_n") * p
        aggs.append(F.min(F.when(hit, F.col(value))).alias(name))
    if count_name:
        aggs.append(F.max("_n").alias(count_name))
    return ranked.groupBy(*keys).agg(*aggs)
