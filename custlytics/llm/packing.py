"""Packing tokenised documents into training sequences of several lengths.

Documents are routed by length to context tiers (1024, 512, 256 and 128 tokens).
A window is opened for the longest waiting document in the smallest tier that
holds it, and its gap is filled with shorter documents, the last one cut where
the window ends. So every window but one per task is full. Windows of one tier
form step groups with the same number of tokens each.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from custlytics.llm.byte_bpe import SPECIAL_TOKEN, encode_texts
from custlytics.llm.text_batches import slices

TIERS = (128, 256, 512, 1024)
STEP_TOKENS = 64 * 1024
END_OF_DOCUMENT = 0
PARTS_PER_CALL = 500


class PartTokenizer:
    """Ids of text parts by the tokenizers library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = self.tokenizer.token_to_id(SPECIAL_TOKEN)
        # The vocabulary writes each byte as one character, so this is the number of bytes per id.
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = len(token)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Many parts go in as one text, and their bytes tell which ids are whose.

        A part that starts with a letter or is white space only would join its
        neighbours, so the special token's string, which no part holds, sets it apart.
        """
        joins = pc.match_substring_regex(parts, r"^[ \n][^ \n]").to_pylist()
        apart = [part if safe else SPECIAL_TOKEN + part + SPECIAL_TOKEN for part, safe in zip(parts.to_pylist(), joins)]
        ids = np.concatenate([self.whole("".join(apart[i:i + PARTS_PER_CALL]))
                              for i in range(0, len(apart), PARTS_PER_CALL)])
        ids = ids[ids != self.special]
        ends = np.cumsum(pc.binary_length(parts).to_numpy())
        return ids, np.diff(np.searchsorted(np.cumsum(self.bytes[ids]), ends, side="right"), prepend=0)


class Packer:
    """Fills windows from waiting pieces ``(length, document, start)``, kept in order of length."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers, self.waiting, self.tokens = sorted(tiers), [], 0

    def add(self, document: int, length: int) -> Iterator[tuple[int, list]]:
        """Take a document in; windows that it fills on its own come out at once."""
        longest = self.tiers[-1]
        for start in range(0, length - longest + 1, longest):
            yield longest, [(longest, document, start)]
        if rest := length % longest:
            insort(self.waiting, (rest, document, length - rest))
            self.tokens += rest

    def full(self) -> Iterator[tuple[int, list]]:
        """Full windows, longest documents first, until the waiting pieces cannot fill the next one."""
        while self.waiting:
            size = next(t for t in self.tiers if t >= self.waiting[-1][0])
            if self.tokens < size:
                return
            window, gap = [], size
            while gap:
                at = bisect_right(self.waiting, gap, key=lambda piece: piece[0])
                length, document, start = self.waiting.pop(max(at - 1, 0))
                if length > gap:  # nothing fits whole: cut the shortest
                    insort(self.waiting, (length - gap, document, start + gap))
                    length = gap
                window.append((length, document, start))
                gap -= length
            self.tokens -= size
            yield size, window

    def rest(self) -> Iterator[tuple[int, list]]:
        """What is left, less than the longest window, in one window to be padded."""
        if self.waiting:
            yield self.tiers[-1], self.waiting[::-1]
            self.waiting, self.tokens = [], 0


def pack(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a training sequence.

    Columns: the id, ``start`` and ``length`` of the piece in its document's ids,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, ``sequence_length`` with padding, and
    ``step_group``. Each document's ids end with id 0, so a null or empty text
    gives one id. Documents are packed with others of the same task; at most one
    sequence per task is padded. ``tokenizer`` is a byte-level BPE file.
    """
    def run(batches):
        coder, packer = PartTokenizer(tokenizer), Packer()
        held: dict[int, tuple] = {}  # documents with waiting pieces: id and token ids
        numbers = iter(range(TaskContext.get().partitionId() << 36, 1 << 63))
        groups = iter(range(TaskContext.get().partitionId() << 36, 1 << 63))
        steps = {size: (0, 0) for size in packer.tiers}  # group and tokens still free in it
        seen = 0

        def rows(windows, kind):
            out = []
            for size, window in windows:
                group, free = steps[size]
                if free < size:
                    group, free = next(groups), STEP_TOKENS
                steps[size] = group, free - size
                number, offset = next(numbers), 0
                for length, document, start in window:
                    key, ids = held[document]
                    out.append((key, start, length, ids[start:start + length].tobytes(), len(ids),
                                number, offset, size, group))
                    offset += length
            columns = zip(*out) if out else [[]] * 9
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

        kind = None
        for batch, texts in slices(batches, text_column):
            kind = batch.column(id_column).type
            ids, offsets = encode_texts(texts, coder.parts, coder.whole)
            windows = []
            for i, key in enumerate(batch.column(id_column).to_pylist()):
                held[seen] = key, np.append(ids[offsets[i]:offsets[i + 1]], np.uint32(END_OF_DOCUMENT))
                windows += packer.add(seen, len(held[seen][1]))
                seen += 1
            yield rows([*windows, *packer.full()], kind)
            held = {document: held[document] for _, document, _ in packer.waiting}
        if held:
            yield rows(packer.rest(), kind)

    names = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group"]
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
             "offset long, sequence_length long, step_group long")
