"""Removing long passages that occur more than once, over a compacted De Bruijn graph.

Every run of ``WINDOW`` words is an edge of the graph. Consecutive edges that share
the same anchor (the smallest hash among their word k-mers) form a path without
branches, so they travel as one row instead of one row per word. A path that occurs
again in full is repeated. Where two different paths share an anchor, the graph
branches inside them: only their edges are looked at one by one, at the source
coordinates. The outcome is the same as comparing all windows of all texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlytics.llm.components import among, numbered, stored, text_of
from custlytics.llm.text_batches import RollingHash, mix, slices, word_hashes, words_of

WINDOW = 35
ANCHOR_WORDS = 12
PIECE = 1 << 16


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` consecutive values is, the first of equal ones.

    NumPy copies the runs it compares, so they are taken piece by piece.
    """
    runs = np.lib.stride_tricks.sliding_window_view(values, width)
    return np.concatenate([runs[i:i + PIECE].argmin(axis=1) for i in range(0, len(runs), PIECE)]) + np.arange(len(runs))


def _paths(starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Paths of all texts: text index, first word in the text, windows, anchor and content hash."""
    anchors_per_window = WINDOW - ANCHOR_WORDS + 1
    if len(hashes) < WINDOW:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    rolling = RollingHash(hashes)
    anchors = rolling.runs(np.arange(len(hashes) - ANCHOR_WORDS + 1), ANCHOR_WORDS)
    begin = np.arange(len(hashes) - WINDOW + 1)
    text = np.searchsorted(starts, begin, side="right") - 1
    begin, text = (x[begin + WINDOW <= starts[text + 1]] for x in (begin, text))  # windows within one text
    at = _smallest(anchors, anchors_per_window)[begin]
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])])[:len(at)])
    windows = np.diff(np.append(first, len(at)))
    return (text[first], begin[first] - starts[text[first]], windows, anchors[at[first]],
            rolling.runs(begin[first], windows + WINDOW - 1))


def _find_paths(docs: DataFrame) -> DataFrame:
    def run(batches):
        for rows, texts in slices(batches, "text"):
            codes, words, starts = words_of(texts)
            text, start, windows, anchor, content = _paths(starts, word_hashes(words)[codes])
            yield pa.RecordBatch.from_arrays(
                [rows.column("row").take(pa.array(text)), pa.array(start.astype(np.int32)),
                 pa.array(windows.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                ["row", "start", "windows", "anchor", "content"])

    return docs.select("row", "text").mapInArrow(run, "row long, start int, windows int, anchor long, content long")


def _find_edges(docs: DataFrame) -> DataFrame:
    """Single windows of the ``paths`` of each text, with the number of times their path occurs."""
    def run(batches):
        for rows, texts in slices(batches, "text"):
            codes, words, starts = words_of(texts)
            hashes = word_hashes(words)[codes]
            # Two independent hashes of a window's words: one could confuse a few among trillions of windows.
            edge, check = RollingHash(hashes), RollingHash(mix(hashes))
            paths = rows.column("paths")
            text = np.repeat(np.arange(len(texts)), pc.list_value_length(paths).to_numpy())
            first, windows, times = (paths.flatten().field(i).to_numpy() for i in range(3))
            step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            text, start = np.repeat(text, windows), np.repeat(first, windows) + step
            both = [pa.array(h.runs(starts[text] + start, WINDOW).view(np.int64)) for h in (edge, check)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("row").take(pa.array(text)), pa.array(start.astype(np.int32)),
                 pa.array(np.repeat(times, windows)), *both], ["row", "start", "times", "edge", "check"])

    return docs.mapInArrow(run, "row long, start int, times long, edge long, check long")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs ``(row, start, windows)`` of repeated windows in ``docs`` (row, text)."""
    paths = _find_paths(docs)
    # Equal windows have equal anchors, so a path whose anchor occurs once repeats nothing.
    # Stored, the anchors are dealt out anew for the join, which can then split a very common one.
    common = stored(paths.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "anchors")
    paths = stored(paths.join(common, "anchor"), "paths")
    # One row per different path, with a place where it occurs.
    distinct = stored(paths.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.first("row").alias("row"), F.first("start").alias("start"),
        F.first("windows").alias("windows")), "distinct_paths")
    whole = paths.join(distinct.filter("times > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "row", "start", "windows")

    branching = distinct.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    unclear = stored(distinct.join(branching, "anchor").groupBy("row")
                     .agg(F.collect_list(F.struct("start", "windows", "times")).alias("paths")), "unclear")
    edges = _find_edges(among(docs, unclear.select("row")).join(unclear.hint("merge"), "row"))
    again = edges.groupBy("edge", "check").agg(F.sum("times").alias("n")).filter("n > 1").select("edge", "check")
    single = edges.filter("times = 1").join(again, ["edge", "check"]).select("row", "start", F.lit(1).alias("windows"))
    return whole.union(single)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the words of any ``WINDOW``-word passage that also starts elsewhere.

    Returns the id, ``n_words``, ``n_removed`` and ``kept_text`` (the words left,
    joined by one space) per input row. All copies of a passage go, the first one
    too, and a passage may repeat within one text. Null and empty texts have no
    words. Rows are told apart by a number stored with them.
    """
    rows = numbered(docs.select(id_column, text_column)).select(
        "row", F.col("columns")[id_column].alias("id"), text_of(text_column).alias("text"))
    runs = repeated_windows(rows).groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))

    def run(batches):
        for batch, texts in slices(batches, "text"):
            codes, words, starts = words_of(texts)
            runs = batch.column("runs")
            first, windows = (runs.flatten().field(i).to_numpy() for i in range(2))
            begin = first + np.repeat(starts[:-1], pc.list_value_length(runs).fill_null(0).to_numpy())
            change = np.zeros(len(codes) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + windows + WINDOW - 1, -1)
            keep = np.cumsum(change)[:-1] == 0
            left = np.concatenate([[0], np.cumsum(keep)])[starts]
            kept = pa.array(words, pa.string()).take(pa.array(codes[keep]))
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), kept), " ")
            n_words = np.diff(starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words), pa.array(n_words - np.diff(left)), text],
                [id_column, "n_words", "n_removed", "kept_text"])

    kind = docs.schema[id_column].dataType.simpleString()
    return rows.repartition("row").join(runs, "row", "left").mapInArrow(
        run, f"`{id_column}` {kind}, n_words long, n_removed long, kept_text string")
