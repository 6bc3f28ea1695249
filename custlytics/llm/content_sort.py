"""Exact duplicates by sorting documents on their content.

Texts are compared without white space. Sampled splitters range-partition the
normalised texts, an external sort places equal ones side by side, and each run
of equal neighbours elects the row that stays. Built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlytics.llm.components import numbered, stored, text_of, without_rows

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A text held by at least this share of the rows is sorted in slices, so that its copies
# spread over many tasks. There can be no more such texts than the inverse of the share.
CROWDED_SHARE = 0.001
SLICES = 1000
SPLITTER_CHARS = 32


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its group of equal texts and whether it is the row that stays.

    Columns: ``row`` (the row's number), the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text. Of equal texts the row with
    the longest original text stays, then the one with the smallest id (null last);
    of fully repeated rows, the one with the lowest number. A null text equals an empty one.
    """
    return _groups(numbered(docs.select(id_column, text_column)), id_column, text_column)


def _groups(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``duplicate_groups`` of numbered rows."""
    text = text_of(text_column)
    rows = docs.select(
        "row", F.col("columns")[id_column].alias("id"),
        F.length(text).alias("chars"), F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
    ).withColumn("text_sha256", F.coalesce(F.sha2("content", 256), F.lit("")))  # never null: no null filter hashes again
    keyed = rows.select("row", "id", "text_sha256")

    crowded_rows = max(2, int(docs.count() * CROWDED_SHARE))
    crowded = (rows.groupBy("text_sha256").count().filter(F.col("count") >= crowded_rows)
               .select("text_sha256", F.lit(SLICES).alias("slices")))
    sliced = (rows.join(F.broadcast(crowded), "text_sha256", "left")
              .withColumn("slice", F.pmod("row", F.coalesce("slices", F.lit(1)))))

    # Splitters are sampled through the Spark driver, so they are short: how the text starts, then its
    # digest. That holds equal (content, slice) together, and the aggregate sorts and compares
    # neighbours in full without another shuffle.
    leader = F.min(F.struct((-F.col("chars")).alias("shortness"), F.col("id").isNull().alias("no_id"), "id", "row"))
    runs = (sliced.withColumn("start", F.substring("content", 1, SPLITTER_CHARS))
            .repartitionByRange("start", "text_sha256", "slice")
            .groupBy("start", "text_sha256", "slice", "content").agg(leader.alias("leader"), F.count("*").alias("n")))
    # Slices of one crowded text meet again by their digest; all other texts have one run.
    # Stored, they are dealt out anew for the join, which can then split the rows of a very common text.
    groups = stored(runs.groupBy("text_sha256").agg(F.min("leader").alias("leader"), F.sum("n").alias("group_size")), "groups")
    return keyed.join(groups, "text_sha256").select(
        "row", F.col("id").alias(id_column), F.col("leader.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("leader.row")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns as they were."""
    rows = numbered(docs)
    return without_rows(rows, _groups(rows, id_column, text_column).filter(~F.col("kept")).select("row"))
