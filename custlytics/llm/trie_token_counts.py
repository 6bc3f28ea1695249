"""Unigram token counts per document, scoring each shared word prefix once.

The distinct words of a batch are walked in sorted order, which visits the trie
of their letters depth first. Each trie node keeps the best unigram score of its
prefix and the number of tokens that gives it, so words with a common prefix
share that work, and only one path of the trie is in memory at a time.
"""

from __future__ import annotations

import math
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlytics.llm.text_batches import slices, sums, words_of

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


def unigram_scores(docs: DataFrame, vocabulary: str, text_column: str = "text") -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces, from how often they spell the words of all ``docs``.

    The vocabulary file orders its pieces but gives no probabilities. Each piece starts with
    one use, so unused ones keep a score. One count per piece reaches the Spark driver.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]

    def run(batches):
        speller = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        for _, texts in slices(batches, text_column):
            codes, words, _ = words_of(texts)
            spelled = speller.encode(words, num_threads=1)
            times = np.repeat(np.bincount(codes, minlength=len(words)), [len(ids) for ids in spelled])
            uses = np.bincount(np.fromiter(chain.from_iterable(spelled), np.int64, len(times)), times).astype(np.int64)
            used = uses.nonzero()[0]
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["piece", "uses"])

    counted = docs.select(text_column).mapInArrow(run, "piece long, uses long").groupBy("piece").agg(F.sum("uses"))
    uses = dict(map(tuple, counted.collect()))  # at most one row per piece
    total = sum(uses.get(i, 0) + 1 for i in plain)
    return {model.id_to_piece(i): math.log((uses.get(i, 0) + 1) / total) for i in plain}


def count_tokens(words: list[str], scores: dict[str, float]) -> np.ndarray:
    """Tokens of each word in its best segmentation; a character without a piece counts its UTF-8 bytes."""
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
    counts = np.zeros(len(words), np.int64)
    best, tokens, before = [0.0], [0], ""
    for at in sorted(range(len(words)), key=words.__getitem__):
        word = WORD_START + words[at]
        shared = len(os.path.commonprefix((before, word)))
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, count = best[end - 1] + unknown, tokens[end - 1] + len(word[end - 1].encode())
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, count = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(count)
        counts[at], before = tokens[-1], word
    return counts


def token_counts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``n_words`` and ``n_tokens`` of each document row.

    Words are separated by white space; each is segmented on its own, by piece scores that all
    ``docs`` give. A null or empty text has none. ``vocabulary`` is a SentencePiece file that each
    executor can open.
    """
    scores = unigram_scores(docs, vocabulary, text_column)

    def run(batches):
        for rows, texts in slices(batches, text_column):
            codes, words, starts = words_of(texts)
            counts = count_tokens(words, scores)
            yield pa.RecordBatch.from_arrays(
                [rows.column(id_column), pa.array(np.diff(starts)), pa.array(sums(counts[codes], starts))],
                [id_column, "n_words", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, n_words long, n_tokens long")
