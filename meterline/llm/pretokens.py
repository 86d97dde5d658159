"""Splits text into the pieces that a byte-level BPE encodes one by one.

The pieces are the matches, from left to right, of

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

They are found for many texts at once: a piece starts where the kind of character
changes, except that one blank belongs to what follows it.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from meterline.llm import texts

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


def _members(character_class: str) -> list[int]:
    """All characters of a class as the tokenizer library sees it, whose Unicode tables may
    be newer than Python's."""
    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    matches = tiktoken.Encoding(
        "class", pat_str=character_class, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={}
    )
    return [ord(c) for c in bytes(matches.encode_ordinary(every)).decode()]


@cache
def _kinds() -> np.ndarray:
    """Kind of every character."""
    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for kind, character_class in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
        kinds[_members(character_class)] = kind
    return kinds


def _starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pieces start. ``first`` marks the first character of each text and has one
    entry more than there are characters."""
    kind = _kinds()[chars]
    start = first[:-1].copy()
    space = kind == _SPACE
    changed = kind[1:] != kind[:-1]
    start[1:] |= changed & (space[1:] | (chars[:-1] != 0x20))
    # the last character of a run of spaces is apart from the rest, unless the text ends
    start[:-1] |= space[:-1] & ~space[1:] & ~first[1:-1]
    for at in np.flatnonzero((chars == ord("'")) & start).tolist():
        for ending in _ENDINGS:
            end = at + 1 + len(ending)
            if not first[at + 1 : end].any() and "".join(map(chr, chars[at + 1 : end])) == ending:
                start[at + 1 : end] = False
                if end < len(start):
                    start[end] = True
                break
    return start


def split(column: pa.Array) -> tuple[list[bytes], list[int]]:
    """The pieces of all texts, and where each text's pieces begin (one entry more than
    texts). Null texts count as empty."""
    data, at = texts.utf8(column)
    raw = data.tobytes()
    chars = data if len(data) and data.max() < 0x80 else np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    wide = len(chars) < len(data)
    if wide:
        place = np.flatnonzero((data & 0xC0) != 0x80)
        char_at = np.searchsorted(place, at)
    else:
        place, char_at = None, at
    first = np.zeros(len(chars) + 1, bool)
    first[char_at] = True
    begin = np.flatnonzero(_starts(chars, first)) if len(chars) else np.zeros(0, np.int64)
    bounds = np.append(place[begin] if wide else begin, len(raw))
    ends = bounds.tolist()
    pieces = [raw[a:b] for a, b in zip(ends, ends[1:], strict=False)]
    return pieces, np.searchsorted(bounds[:-1], at).tolist()
