"""Near-duplicate documents by Order MinHash and banded alignment.

A document is its sequence of five-word shingles, each labelled with how often it
occurred before. For each of many random orders the sketch takes the few smallest
shingles and keeps them in text order, so two documents share a sketch entry when
they have these shingles in common and in the same order. Documents that share an
entry, directly or through others, form a cluster of candidates, and within it
every pair is compared: first by common shingles, then by alignment.

The similarity of two documents is the number of aligned shingles over the number
of all their shingles, each aligned pair counted once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlytics.llm.components import among, connected, numbered, stored, text_of, without_rows
from custlytics.llm.text_batches import RollingHash, mix, slices, word_hashes, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# With these, two long documents of similarity 0.8 share no entry with a chance of about 3 in a million:
# (1 - 0.8 ** PICKS) ** ORDERS. With few shingles the orders agree less often.
ORDERS = 24
PICKS = 4

# Texts of up to so many shingles differ from what they share with a similar one by one shingle at
# most, so entries that leave out one shingle each find every such pair.
FEW = 9

# Documents compared at once; larger clusters are compared block by block.
BLOCK = 256

_FACTORS = mix(np.arange(1, ORDERS + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """A hash per shingle and its occurrence number, in text order; all differ within a document."""
    size = min(SHINGLE_WORDS, len(words))
    shingles = RollingHash(words).runs(np.arange(len(words) - size + 1), size)
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    place = np.arange(len(ranked))
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    occurrence = place - np.maximum.accumulate(np.where(first, place, 0))
    labelled = np.empty_like(shingles)
    labelled[order] = mix(ranked + occurrence.astype(np.uint64))
    return labelled


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One entry per random order: the smallest shingles, hashed in text order."""
    values = shingles * _FACTORS[:, None]
    values ^= values >> np.uint64(32)
    picks = min(PICKS, len(shingles))
    places = np.sort(np.argpartition(values, picks - 1, axis=1)[:, :picks], axis=1)
    entries = np.arange(ORDERS, dtype=np.uint64)
    for pick in range(picks):
        entries = mix(entries * np.uint64(31) + shingles[places[:, pick]])
    return entries


def few_entries(shingles: np.ndarray) -> np.ndarray:
    """More entries for a text of few shingles: all of them in text order, and all but each one."""
    count = len(shingles)
    if count > FEW:
        return np.zeros(0, np.uint64)
    left_out = np.arange(count + 1) if count * (1 - SIMILARITY) > 1 - 1e-9 else np.array([count])
    entries = np.full(len(left_out), ORDERS, np.uint64)
    for place, shingle in enumerate(shingles):
        entries = np.where(left_out == place, entries, mix(entries * np.uint64(31) + shingle))
    return entries


def aligned(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the longest common subsequence of two shingle sequences reaches the similarity.

    Shingles further apart than the band cannot be part of an alignment that
    does. Labels are unique, so the rest is a longest increasing subsequence.
    """
    total = len(a) + len(b)
    needed = similarity / (1 + similarity) * total - 1e-9
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= total - 2 * needed
    partners = in_b[near][np.argsort(in_a[near])]
    if len(partners) < needed or (np.diff(partners) > 0).all():
        return len(partners) >= needed
    ends = np.full(len(partners), len(b))
    length = 0
    for partner in partners:
        at = int(np.searchsorted(ends[:length], partner))
        ends[at] = partner
        length = max(length, at + 1)
    return length >= needed


def common_shingles(documents: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each pair of documents has in common."""
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    _, code, count = np.unique(np.concatenate(documents), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    _, code = np.unique(code[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    common = np.zeros((len(documents), len(documents)), np.float32)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        part = slice(*np.searchsorted(code, [start, start + 4096]))
        has = np.zeros((len(documents), 4096), np.float32)
        has[owner[part], code[part] - start] = 1
        common += has @ has.T
    return common


def links_within(documents: list[np.ndarray], block: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar documents that connect all similar ones; with two blocks, only pairs across them."""
    size = np.array([len(d) for d in documents])
    common = common_shingles(documents)
    close = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
    if len(np.unique(block)) > 1:
        close &= block[:, None] != block[None, :]
    group = np.arange(len(documents))
    links = []
    for i in range(len(documents)):
        for j in np.flatnonzero(close[i, :i]):
            if group[i] != group[j] and aligned(documents[i], documents[j], similarity):
                links.append((i, int(j)))
                group[group == group[i]] = group[j]
    return links


def _sketches(docs: DataFrame) -> DataFrame:
    """``(row, words_a, words_b, entries)`` of each text with words; the middle two identify its words."""
    def run(batches):
        for rows, texts in slices(batches, "text"):
            codes, words, starts = words_of(texts)
            hashes = word_hashes(words)[codes]
            filled = np.flatnonzero(np.diff(starts))
            own = [hashes[starts[i]:starts[i + 1]] for i in filled]
            shingles = [labelled_shingles(h) for h in own]
            entries = [np.concatenate([sketch(s), few_entries(s)]) for s in shingles]
            identity = RollingHash(hashes), RollingHash(mix(hashes))
            keys = [r.runs(starts[filled], np.diff(starts)[filled]).view(np.int64) for r in identity]
            flat = np.concatenate(entries).view(np.int64) if entries else np.zeros(0, np.int64)
            ends = np.cumsum([0, *map(len, entries)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row").take(pa.array(filled)), *map(pa.array, keys), lists],
                ["row", "words_a", "words_b", "entries"])

    return docs.mapInArrow(run, "row long, words_a long, words_b long, entries array<long>")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per input row: the id, ``class_id``, ``class_size`` and ``kept``, with the row's number ``row``.

    Documents linked by similarity, directly or through others, form a class.
    ``class_id`` is the id of its row with the lowest number, which is ``kept``.
    Texts shorter than a shingle are compared as a whole. A text without words
    (null, empty or blank) is like no other and keeps a class of its own.
    """
    return _classes(numbered(docs.select(id_column, text_column)), id_column, text_column, similarity)


def _classes(docs: DataFrame, id_column: str, text_column: str, similarity: float = SIMILARITY) -> DataFrame:
    """``near_duplicate_classes`` of numbered rows."""
    rows = docs.select("row", F.col("columns")[id_column].alias("id"), text_of(text_column).alias("text"))
    sketches = stored(_sketches(rows.select("row", "text")), "sketches")

    # Copies with the same words are one text from here on.
    texts = sketches.groupBy("words_a", "words_b").agg(F.min("row").alias("text_row"))
    copies = sketches.join(texts, ["words_a", "words_b"]).select("row", "text_row")
    entries = (sketches.join(texts.select(F.col("text_row").alias("row")), "row", "left_semi")
               .select("row", F.explode("entries").alias("entry")))
    hubs = entries.groupBy("entry").agg(F.min("row").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    candidates = connected(entries.join(hubs, "entry").select("row", "hub"))

    # Each cluster is dealt into blocks, and each pair of blocks is one piece of work.
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = stored(candidates.join(sizes, "component").withColumn("block", block)
                   .select(F.col("node").alias("row"), "component", "block", "blocks"), "candidates")
    # Only texts that have something to be compared with move.
    with_text = among(rows.select("row", "text"), dealt.select("row")).join(dealt.hint("merge"), "row")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    work = with_text.select("row", "text", "component", "block", other.alias("other")).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        codes, words, starts = words_of(pa.array(part["text"], pa.large_string()))
        hashes = word_hashes(words)[codes]
        documents = [labelled_shingles(hashes[a:b]) for a, b in zip(starts, starts[1:])]
        links = links_within(documents, part["block"].to_numpy(), similarity)
        row = part["row"].to_numpy()
        return pd.DataFrame({"a": [row[i] for i, _ in links], "b": [row[j] for _, j in links]}, dtype="int64")

    links = work.groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")
    classes = connected(links).select(F.col("node").alias("text_row"), "component")
    placed = copies.join(classes, "text_row", "left").select(
        "row", F.coalesce("component", "text_row").alias("first_row"))
    sized = placed.groupBy("first_row").agg(F.count("*").alias("class_size"))
    named = sized.join(rows.select(F.col("row").alias("first_row"), F.col("id").alias("class_id")), "first_row")
    found = placed.join(named, "first_row")
    return rows.select("row", "id").join(found, "row", "left").select(
        "row", F.col("id").alias(id_column),
        F.when(F.col("first_row").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("first_row") == F.col("row"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the first document of each class, all columns as they were."""
    rows = numbered(docs)
    return without_rows(rows, _classes(rows, id_column, text_column).filter(~F.col("kept")).select("row"))
