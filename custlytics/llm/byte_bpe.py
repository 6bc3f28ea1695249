"""Byte-level BPE over documents: split into parts that encode on their own, each distinct part encoded once.

A part is a word with the white space before it. A byte-level BPE tokenizer
never merges across the start of such a part, so a document's ids are those of
its parts in order. Texts where that does not hold (runs of white space, rare
space characters, the special token's string) are encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from custlytics.llm.text_batches import distinct_parts, sums

SPECIAL_TOKEN = "<|endoftext|>"
PART_MARK = "\x1f"

# Texts that cannot be cut before each space or line end: other white space, three in a row or two at the end.
WHOLE = (r"[\t\x0b\x0c\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
         r"|[ \n]{3}|[ \n]{2}$|<\|endoftext\|>")


def encode_texts(texts: pa.Array, encode_parts: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
                 encode_whole: Callable[[str], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row and the offsets where each text's ids start.

    ``encode_parts`` returns the ids of all its parts in a row and the number of ids of each.
    """
    whole = pc.match_substring_regex(texts, WHOLE)
    cut = pc.if_else(whole, "", texts)
    for space in " \n":
        cut = pc.replace_substring(cut, space, PART_MARK + space)
    codes, parts, starts = distinct_parts(pc.split_pattern(cut, PART_MARK))
    encoded, lengths = encode_parts(parts)
    by_part = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), pa.array(encoded))
    ids = by_part.take(pa.array(codes)).flatten().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sums(lengths[codes], starts))])
    rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    if not len(rows):
        return ids, offsets
    pieces, last, added = [], 0, np.zeros(len(texts), np.int64)
    for row in rows:
        own = encode_whole(texts[int(row)].as_py())
        pieces += [ids[last:offsets[row]], own]
        last, added[row] = offsets[row], len(own)
    return np.concatenate([*pieces, ids[last:]]), offsets + np.concatenate([[0], np.cumsum(added)])
