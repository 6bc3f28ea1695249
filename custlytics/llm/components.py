"""Helpers for iterative jobs: tables stored between steps, numbered rows, and connected components of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlytics.session import shared_dir

BITMAP_BYTES = 4096  # what Spark keeps for 32,768 numbers
BITMAP_LIMIT = 256 << 20


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read again, so that a lost executor costs no recomputation."""
    path = shared_dir(rows.sparkSession, name)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(docs: DataFrame, *derived: Column) -> DataFrame:
    """The rows of ``docs`` stored as ``(row, columns)`` and ``derived`` columns, where ``row`` is a number of their own.

    Spark may cut the same files differently for every job, as executors come and go, so
    the place of a row in a scan does not name it; a number written with the row does.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("columns")
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), columns, *derived), "rows")


def text_of(text_column: str) -> Column:
    """The text of a numbered row; a null one is empty."""
    return F.coalesce(F.col("columns")[text_column], F.lit(""))


def among(rows: DataFrame, chosen: DataFrame, inside: bool = True) -> DataFrame:
    """Numbered ``rows`` whose number is in ``chosen`` (row), or those whose number is not.

    One bit per row tells them apart, so the texts stay where they are. Beyond
    ``BITMAP_LIMIT`` bytes, enough for two billion rows, they are joined by number instead.
    """
    bits = stored(chosen.groupBy(F.bitmap_bucket_number("row").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("_bits")), "bits")
    if bits.count() * BITMAP_BYTES > BITMAP_LIMIT:
        return rows.join(chosen, "row", "left_semi" if inside else "left_anti")
    at = F.bitmap_bit_position("row")
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (at % 8).cast("int")), F.lit(0)) == 1
    return rows.withColumn("_bucket", F.bitmap_bucket_number("row")).join(F.broadcast(bits), "_bucket", "left").filter(
        held if inside else ~held).select(rows.columns)


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The columns of numbered ``rows`` except those whose number is in ``dropped`` (row)."""
    return among(rows, dropped, inside=False).select("columns.*")


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links`` (two long columns); a component is named by its smallest node.

    Each round hangs every node's larger neighbours under its smallest one, then
    does the same with the smaller neighbours, until only stars are left
    ("Connected Components in MapReduce and Beyond", Kiveris et al. 2014). Nodes are
    never gathered: minima are aggregated before they move, and joined back.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        hung = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        below = hung.join(lowest, "u")
        edges = stored(below.select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", "m"))
                       .filter("u > v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
