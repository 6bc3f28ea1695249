"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter trigrams, weighted by inverse document
frequency and normalised. Each language is described by a few clustered
centroids; the one with the largest cosine names the language, and a text that is
far from all of them is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlytics.llm.text_batches import slices

DIMENSIONS = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 2000
MIN_SIMILARITY = 0.15
UNDETERMINED = "und"
ROWS_AT_ONCE = 512


def trigram_vectors(texts: pa.Array) -> np.ndarray:
    """Normalised trigram vectors; a text without letters gives zeros.

    Letters are lowered, everything between words becomes one space, and the
    space at either end of a word counts as a letter of its trigrams.
    """
    clean = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " ")
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in enumerate(clean):
        letters = np.frombuffer(b" " + text.as_py().strip().encode() + b" ", np.uint8).astype(np.uint32)
        if len(letters) > 2:
            grams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761)
            vectors[row] = np.bincount(grams >> np.uint32(20), minlength=DIMENSIONS)
    return normalised(np.log1p(vectors))


def normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids by cosine k-means, begun from vectors far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (vectors @ normalised(centres).T).argmax(axis=1)
        centres = np.stack([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c]
                            for c in range(len(centres))])
    return centres


@dataclass
class LanguageModel:
    languages: list[str]  # one per centroid
    centroids: np.ndarray
    weights: np.ndarray  # inverse document frequency per dimension


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
        sample_per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn centroids from about ``sample_per_language`` texts of each language.

    The sample is drawn by a hash of the text, and copies of a text count once, so it is the
    same in every run and however the rows are stored. Rows without text or language teach
    nothing. Only centroids and document frequencies, a few vectors per language, reach the
    Spark driver.
    """
    rows = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    lot = F.xxhash64("text")
    totals = rows.groupBy("lang").agg(F.approx_count_distinct(lot).alias("n_texts"))  # one row per language
    draw = F.pmod(lot, F.lit(1_000_000)) * F.col("n_texts") < 1_000_000 * sample_per_language
    sample = rows.join(F.broadcast(totals), "lang").filter(draw).select("lang", "text").distinct()

    def learn(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values("text")  # clusters begin from the first text
        vectors = np.vstack([trigram_vectors(pa.array(part, pa.large_string()))
                             for part in np.array_split(texts["text"].to_numpy(), len(texts) // ROWS_AT_ONCE + 1)])
        seen = (vectors > 0).sum(axis=0).astype(np.float32)
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "n": len(texts), "seen": [seen.tobytes()],
                             "centres": [cluster(vectors, centroids).astype(np.float32).tobytes()]})

    learnt = sample.groupBy("lang").applyInPandas(learn, "lang string, n long, seen binary, centres binary").collect()
    learnt.sort(key=lambda r: r["lang"])
    if not learnt:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32))
    seen = sum(np.frombuffer(r["seen"], np.float32) for r in learnt)
    weights = np.log1p(sum(r["n"] for r in learnt) / (1 + seen)).astype(np.float32)
    centres = [np.frombuffer(r["centres"], np.float32).reshape(-1, DIMENSIONS) for r in learnt]
    return LanguageModel([r["lang"] for r, c in zip(learnt, centres) for _ in c],
                         normalised(np.vstack(centres) * weights), weights)


def predict(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text",
            min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The id, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` of each document row.

    A text that is null or has no letter, or any text when the model knows no
    language, is ``und`` with score 0. ``rejected`` marks texts whose nearest
    centroid is further than ``min_similarity`` allows.
    """
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, text_column):
            for start in range(0, len(texts), ROWS_AT_ONCE):
                vectors = trigram_vectors(texts.slice(start, ROWS_AT_ONCE))
                known = vectors.any(axis=1) & bool(model.languages)
                closeness = np.zeros((len(vectors), 1)) if not model.languages else (
                    normalised(vectors * model.weights) @ model.centroids.T)
                score = np.where(known, closeness.max(axis=1).clip(0, 1), 0.0).astype(float)
                nearest = np.where(known, closeness.argmax(axis=1), len(model.languages))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_column).slice(start, ROWS_AT_ONCE), pa.array(names[nearest], pa.string()),
                     pa.array(score), pa.array(score < min_similarity)], [id_column, "lang_pred", "score", "rejected"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {kind}, lang_pred string, score double, rejected boolean")
