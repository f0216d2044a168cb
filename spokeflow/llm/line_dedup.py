"""Removing lines that many documents repeat: menus, licence notes, cookie notices.

Every line is normalised and hashed, the documents of each hash are counted, and lines of
hashes in too many documents are dropped by their position.  Only hashes and positions
are exploded; a text itself moves once, to meet the positions that it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.session import materialize

#: Space and the control characters 9 to 13.
WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Repeated lines that are sent whole to every task: 16 bytes each.
SENT_LINES = 1_000_000


def line_key(line: Column) -> Column:
    """What makes lines equal: their text without outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), CAPITALS, SMALL)


def _line_hashes(text: Column, least_length: int) -> Column:
    """A hash for each line of a text; null for lines too short to be dropped."""

    def of(line: Column) -> Column:
        return F.when(F.length(line_key(line)) >= least_length, F.md5(line_key(line).cast("binary")))

    return F.transform(F.split(text, "\n"), of)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ``dropped`` positions, joined: the stretches between them."""
    edges = F.concat(F.array(F.lit(-1)), F.array_sort(dropped), F.array(F.size(lines)))
    between = F.arrays_zip(F.slice(edges, 1, F.size(edges) - 1).alias("a"), F.slice(edges, 2, F.size(edges) - 1).alias("b"))
    return F.array_join(F.flatten(F.transform(between, lambda e: F.slice(lines, e["a"] + 2, e["b"] - e["a"] - 1))), "\n")


def drop_repeated_lines(docs: DataFrame, documents: int = 10, least_length: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines found in at least ``documents`` of them.

    Texts are split at line feeds; lines are equal if :func:`line_key` is, and those
    whose key has fewer than ``least_length`` characters always stay.  A repeated line goes from
    every document, each time it stands there; the others are joined again, unchanged.
    Adds ``n_lines`` (before) and ``n_dropped``, which replace columns of these
    names; all other columns stay.  A null or empty text is one empty line and comes
    back empty.  Each row counts as one document, also if ids are null or repeated.
    """
    kept = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    doc = F.struct(F.lit(0).alias(text_col), *(F.col(f"`{c}`") for c in kept))
    rows = docs.select(doc.alias("doc"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hashes = _line_hashes(F.col("text"), least_length)
    lines = rows.select(F.explode(F.array_distinct(hashes)).alias("line")).where("line is not null").groupBy(F.unhex("line").alias("line"))
    repeated = materialize(lines.agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= documents))

    # Rows equal in id and text lose the same lines, so a hash of both finds them again.
    rows = rows.withColumns({f"row_{seed}": F.xxhash64(F.lit(seed), "id", "text") for seed in (1, 2)})
    places = rows.select("row_1", "row_2", F.posexplode(hashes).alias("at", "line")).where("line is not null").withColumn("line", F.unhex("line"))
    total = repeated.agg(F.count(F.lit(1)).alias("lines"), F.sum("found").alias("found")).first()
    if total.lines <= SENT_LINES:
        dropped = places.join(F.broadcast(repeated), "line", "left_semi")
    else:  # at most SENT_LINES lines can be found more often than this
        often = F.col("found") > total.found / SENT_LINES
        dropped = places.join(F.broadcast(repeated.where(often)), "line", "left_semi").union(places.join(repeated.where(~often), "line", "left_semi"))
    dropped = dropped.groupBy("row_1", "row_2").agg(F.collect_set("at").alias("dropped"))

    found = rows.join(dropped, ["row_1", "row_2"], "left").withColumn("lines", F.split("text", "\n"))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("lines"), F.col("dropped")))
    return found.select(
        *(text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c == text_col or c in kept),
        F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of each document, how many stand in ten documents or more, and a digest of the rest."""
    found = drop_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
