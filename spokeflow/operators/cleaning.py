"""Row filters and deduplication.

``distinct_lines`` removes re-delivered copies of a line; ``latest_per_key``
keeps the last write per key.  Both shuffle once on their keys; the keys
(file and line, or day and bike) have no hot values, so the shuffle spreads
evenly even when one station or one file carries a large share of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.parsing import is_present


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where every named column is non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def keep_full_timestamps(df: DataFrame, column: str = "start_time", min_length: int = 17) -> DataFrame:
    """Keep rows whose raw time text has at least ``min_length`` characters."""
    return df.where(F.length(column) >= min_length)


def all_present(columns: Iterable[str]) -> Column:
    """True when no named text field is NULL or blank (the marker counts as present)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_present(c)
    return cond


def keep_complete_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop a row if any named raw field is NULL or blank, even an unused one."""
    return df.where(all_present(columns))


def keep_dated_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose derived date is NULL."""
    return df.where(F.col(column).isNotNull())


def distinct_lines(df: DataFrame, keys: Sequence[str] = ("src_file", "src_line")) -> DataFrame:
    """One row per delivered line: drops copies from a re-delivered file.

    Copies of a line (rows equal in ``keys``) are identical in every
    column, so a plain ``distinct`` over the projected columns keeps exactly
    one row per line.  That is a hash aggregate with a partial step in each
    task (no sort, unlike keeping the first row of each key), and it is
    deterministic, so Spark can reuse its shuffle when a plan reads the
    result twice.  Project the columns you need first so the shuffle
    carries only them; ``keys`` must be among them.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"distinct_lines needs the line key columns {missing}")
    return df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Last-write-wins: per key, keep the row that is greatest in ``order_by``.

    One hash shuffle on the key and one sort inside each partition; the
    ordering columns make the winner deterministic regardless of how the
    input is split.  Rows are dealt before they are sorted, so the memory of
    a task depends on its share of the keys and not on the size of a file.
    """
    order = [F.col(c).desc() if isinstance(c, str) else c.desc() for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.repartition(*keys).withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
