"""Byte-level BPE encoding and decoding as streams with bounded memory.

The encoder reads bytes left to right and knows, for each position, the one
token that ends there in the encoding of the text so far. A later token can only
start within the longest token's length of the current position: that is the
lookahead which suffices for the merge list. Once all positions within it agree
on the tokens before them, those tokens are stable and are emitted.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from custlytics.llm.byte_bpe import SPECIAL_TOKEN, encode_texts
from custlytics.llm.text_batches import BoundedCache, slices

# How a byte-level tokenizer of this family splits text before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 300_000
CACHED_PAIRS = 200_000
SLICE_BYTES = 4 << 20  # encoding and decoding hold a worker each, so both stay small


def byte_alphabet() -> dict[str, int]:
    """The vocabulary file writes each byte as a visible character: itself, or one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        alphabet = byte_alphabet()
        spell = lambda token: bytes(alphabet[c] for c in token)
        self.ids = {spell(token): i for token, i in stored["model"]["vocab"].items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        self.ranks = {(spell(a), spell(b)): rank for rank, (a, b) in enumerate(merges)}
        self.lookahead = max(map(len, self.ids))
        self.tokens = ahocorasick.Automaton()  # finds tokens in bytes written as the first 256 characters
        for token in self.ids:
            self.tokens.add_word(token.decode("latin-1"), token)
        self.tokens.make_automaton()
        self.special = next(t["id"] for t in stored["added_tokens"] if t["content"] == SPECIAL_TOKEN)
        spelled = dict(zip(self.ids.values(), self.ids)) | {self.special: SPECIAL_TOKEN.encode()}
        self.spelling = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.large_binary())
        self.stay_apart = BoundedCache(lambda pair: self.merge(b"".join(pair)) == [*pair], CACHED_PAIRS)
        self.words = BoundedCache(self.encode_word, CACHED_WORDS)

    def merge(self, data: bytes) -> list[bytes]:
        """The merge list applied to a short string, lowest rank first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        never = len(self.ranks)
        ranks = [self.ranks.get(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < never:
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = self.ranks.get((parts[at], parts[at + 1]), never)
        return parts

    def stream(self, data: bytes) -> Iterator[bytes]:
        """Tokens of one pre-token, each as soon as no later byte can change it."""
        ending: dict[int, bytes] = {0: b""}  # position -> the token that ends there
        stay_apart, done, check_at = self.stay_apart, 0, 4 * self.lookahead
        for last, token in self.tokens.iter(data.decode("latin-1")):  # by end, longest first
            end = last + 1
            if end in ending or (start := end - len(token)) not in ending:
                continue
            if start and not stay_apart[ending[start], token]:
                continue
            ending[end] = token
            if end >= check_at:
                for stable in self.agreed(ending, done, end):
                    yield stable
                    done += len(stable)
                for at in [at for at in ending if at < done]:
                    del ending[at]
                check_at = max(end + 1, done + 4 * self.lookahead)
        yield from self.path(ending, done, len(data))

    @staticmethod
    def path(ending: dict[int, bytes], start: int, end: int) -> list[bytes]:
        """The tokens between two positions, read backwards from ``end``."""
        tokens = []
        while end > start:
            tokens.append(ending[end])
            end -= len(ending[end])
        return tokens[::-1]

    def agreed(self, ending: dict[int, bytes], start: int, end: int) -> list[bytes]:
        """The first tokens that every position within the lookahead has in common."""
        paths = [self.path(ending, start, at) for at in range(end - self.lookahead + 1, end + 1) if at in ending]
        common = os.path.commonprefix(paths)
        return common if len(common) < min(map(len, paths)) else common[:-1]

    def encode_word(self, word: str) -> bytes:
        return b"".join([self.ids[token].to_bytes(4, "little") for token in self.stream(word.encode())])

    def encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, split = self.words, PRE_TOKEN.findall
        encoded = [b"".join([words[w] for w in split(part)]) for part in parts.to_pylist()]
        return np.frombuffer(b"".join(encoded), "<u4"), np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4

    def encode(self, text: str) -> np.ndarray:
        """Ids of any text; the special token's string is its own id."""
        special = np.array([self.special], "<u4").tobytes()
        return np.frombuffer(special.join(
            b"".join(self.words[w] for w in PRE_TOKEN.findall(part)) for part in text.split(SPECIAL_TOKEN)), "<u4")

    def spell(self, ids: np.ndarray) -> memoryview:
        """The bytes that the ids stand for."""
        spelled = self.spelling.take(pa.array(ids))
        length = pc.sum(pc.binary_length(spelled)).as_py() or 0
        return memoryview(spelled.buffers()[2])[:length] if length else memoryview(b"")


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text from UTF-8 bytes cut anywhere; a broken sequence becomes the replacement character."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield decoder.decode(chunk)
    yield decoder.decode(b"", final=True)


_loaded: dict[str, Transducer] = {}


def transducer(path: str) -> Transducer:
    """One transducer per file and Python worker."""
    if path not in _loaded:
        _loaded[path] = Transducer(path)
    return _loaded[path]


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids of each text: the id column and ``ids`` (array of int). A null or empty text has no ids.

    ``vocabulary`` is a byte-level BPE file that each executor can open.
    """
    def run(batches):
        coder = transducer(vocabulary)
        for rows, texts in slices(batches, text_column, SLICE_BYTES):
            ids, offsets = encode_texts(texts, coder.encode_parts, coder.encode)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([rows.column(id_column), lists], [id_column, "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str, chunk_ids: int = 1 << 16) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for; null ids give an empty text."""
    def text(coder: Transducer, ids: np.ndarray) -> str:
        return "".join(decode_stream(coder.spell(ids[i:i + chunk_ids]) for i in range(0, len(ids), chunk_ids)))

    def run(batches):
        coder = transducer(vocabulary)
        for batch in batches:
            lists = batch.column("ids")
            texts = [text(coder, ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)) for ids in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
