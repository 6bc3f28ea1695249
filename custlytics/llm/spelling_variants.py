"""Grouping words with their spelling variants, from products of letter-count matrices.

Two words one edit apart have letter counts whose squared distance is at most two,
and lengths that differ by one at most. They also share all that lies before the edit
or all that follows it, so one half of the shorter word occurs in both. Words are
therefore sorted by length and half, and blocks of them are compared at once: one
matrix product gives all squared distances, and the few close pairs are compared
letter by letter. A word that is much rarer than a near one is taken for its variant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlytics.llm.components import stored

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 26 + 64  # a to z and U+00C0 to U+00FF

MIN_LENGTH = 5
MIN_COUNT = 3
# A form occurs at least this many times as often as its variant.
FORM_RATIO = 2

BLOCK = 512


def words_in(text: Column) -> Column:
    """The words of a text, A to Z in lower case; a null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``(word, n)`` of all words long and frequent enough to be grouped."""
    words = docs.select(F.explode(words_in(F.col(f"`{text_column}`"))).alias("word"))
    return words.filter(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n")).filter(
        F.col("n") >= MIN_COUNT)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each letter, one row per word."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    symbol = np.where(points < 0xC0, points - ord("a"), points - 0xC0 + 26)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * SYMBOLS + symbol, minlength=len(words) * SYMBOLS).reshape(-1, SYMBOLS)
    # Squared counts of words below 4096 letters are exact in single precision.
    return counts.astype(np.float32 if max(map(len, words)) < 4096 else np.float64)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[at + 1 - (len(b) - len(a)):] == b[at + 1:]


def close_pairs(block: pd.DataFrame) -> list[tuple[int, int]]:
    """Rows of a block (shorter, side, cell, part, apart, word) that are one edit apart, each pair in one cell only."""
    words = block["word"].tolist()
    counts = letter_counts(words)
    norms = (counts * counts).sum(axis=1)
    first, second = np.nonzero(np.triu(norms[:, None] + norms[None, :] - 2 * (counts @ counts.T) <= 2, 1))
    cell, part, apart = (block[c].to_numpy() for c in ("cell", "part", "apart"))
    shorter, side = block["shorter"].to_numpy(), block["side"].to_numpy()
    length = np.array([len(w) for w in words])
    wanted = (cell[first] == cell[second]) & (np.minimum(length[first], length[second]) == shorter[first])
    wanted &= ~apart[first] | (part[first] != part[second])
    pairs = []
    for i, j in zip(first[wanted].tolist(), second[wanted].tolist()):
        half = int(shorter[i]) // 2
        # Words that share both halves meet under the first one.
        if one_edit_apart(words[i], words[j]) and not (side[i] and words[i][:half] == words[j][:half]):
            pairs.append((i, j))
    return pairs


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words in sorted rows: whole cells are gathered into blocks of at least ``BLOCK`` rows."""
    def near(block: pd.DataFrame) -> pd.DataFrame:
        pairs = np.array(close_pairs(block), np.int64).reshape(-1, 2)
        one, other = np.concatenate([pairs, pairs[:, ::-1]]).T
        word, n = block["word"].to_numpy(), block["n"].to_numpy()
        return pd.DataFrame({"word": word[one], "n": n[one], "near": word[other], "near_n": n[other]})

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        cell = rows["cell"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(rows) else np.zeros(0, int)
        begin = 0
        for start in starts:
            if start - begin >= BLOCK:
                yield near(rows.iloc[begin:start])
                begin = start
        rest = rows.iloc[begin:]
    if rest is not None and len(rest):
        yield near(rest)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every two words (word, n) one edit apart, in both directions.

    A word is compared as the shorter and as the longer one, under each half. Halves that
    very many words share are dealt into parts, and each two parts make a cell of their own.
    """
    half = F.floor(F.col("shorter") / 2).cast("int")
    length = F.length("word")
    sides = words.withColumn("shorter", F.explode(F.array(length, length - 1))).filter(F.col("shorter") >= MIN_LENGTH)
    first = F.substring("word", F.lit(1), half)
    second = F.substring("word", length - (F.col("shorter") - half) + 1, F.col("shorter") - half)
    halves = sides.select("word", "n", "shorter", F.posexplode(F.array(first, second)).alias("side", "half"))
    key = ["shorter", "side", "half"]
    crowded = stored(halves.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).alias("parts")).filter("parts > 1"), "crowded")
    parts = F.coalesce("parts", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    dealt = halves.join(crowded, key, "left").withColumn("part", F.pmod(F.xxhash64("word"), parts)).select(
        "*", other.alias("other"))
    cells = dealt.select(
        "word", "n", "shorter", "side", "part",
        F.xxhash64(*key, F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
        (F.col("part") != F.col("other")).alias("apart"))
    return cells.repartition("cell").sortWithinPartitions("shorter", "cell").mapInPandas(
        _compare, "word string, n long, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word of ``forms`` (word, form) ends when forms are followed to the last.

    Every round doubles the steps taken. Forms grow more frequent, so there are no circles.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(ahead, "root", "left").select("word", "root", "next"), "roots")
        if step.filter("next IS NOT NULL").isEmpty():
            return reached
        reached = step.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Each frequent word of ``docs`` with its near words and the form that it varies.

    Returns ``word``, ``form`` (null if no near word is frequent enough), ``root`` (the
    last form, or the word itself), ``n``, ``n_near`` and ``form_n``. The form is the most
    frequent near word, of equals the first in code-point order. Null and empty texts
    have no words; repeated rows count again; other columns are ignored.
    """
    words = stored(count_words(docs, text_column), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    found = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    near = stored(found.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                               F.when(is_form, -F.col("best.rank")).alias("form_n")), "near_words")
    roots = follow(near.filter("form IS NOT NULL"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
