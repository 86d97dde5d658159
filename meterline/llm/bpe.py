"""Byte-level BPE encoding and decoding with a public rank file.

Encoding has two tiers. A minimal perfect hash finds pieces that are tokens as they
stand; it has exactly one slot for each token and compares the token there. Other
pieces are merged from single bytes: the bytes form a linked list, and a heap yields
the pair with the lowest rank.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import pretokens, texts
from meterline.llm.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pieces remembered by a worker before it starts afresh; bounds memory, not results.
REMEMBERED = 250_000
_LOW = (1 << 32) - 1


class TokenHash:
    """Minimal perfect hash from tokens to ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size, self.groups = len(ranks), len(ranks) // 3 + 1
        self.tokens, self.ranks = [b""] * self.size, [0] * self.size
        self.shift = [0] * self.groups
        self.key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
        members: list[list[tuple[int, bytes]]] = [[] for _ in range(self.groups)]
        for token in ranks:
            h = xxhash.xxh3_64_intdigest(token)
            members[h % self.groups].append((h, token))
        free = [True] * self.size
        singles = []
        for group in sorted(range(self.groups), key=lambda g: -len(members[g])):
            if len(members[group]) < 2:
                singles.append(group)
                continue
            shift, slots = 0, []
            while len(set(slots)) < len(members[group]) or not all(free[s] for s in slots):
                shift += 1
                slots = [self._slot(h, shift) for h, _ in members[group]]
            self.shift[group] = shift
            for slot, (_, token) in zip(slots, members[group], strict=True):
                free[slot], self.tokens[slot], self.ranks[slot] = False, token, ranks[token]
        # groups of one take the slots that are left, written as negative numbers
        left = (slot for slot in range(self.size) if free[slot])
        for group in singles:
            for _, token in members[group]:
                slot = next(left)
                self.shift[group], self.tokens[slot], self.ranks[slot] = -slot - 1, token, ranks[token]

    def __eq__(self, other: object) -> bool:
        return isinstance(other, TokenHash) and self.key == other.key

    def __hash__(self) -> int:
        return hash(self.key)

    def _slot(self, h: int, shift: int) -> int:
        return ((h ^ shift * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 >> 32 & _LOW) % self.size

    def get(self, token: bytes) -> int | None:
        if not self.size:
            return None
        h = xxhash.xxh3_64_intdigest(token)
        shift = self.shift[h % self.groups]
        slot = -shift - 1 if shift < 0 else self._slot(h, shift)
        return self.ranks[slot] if self.tokens[slot] == token else None


def merge(piece: bytes, rank: Callable[[bytes], int | None]) -> list[int]:
    """Ranks of a piece's tokens: the adjacent pair with the lowest rank is joined (the
    leftmost of equal ones) until no pair is a token."""
    end = len(piece)
    following = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    heap = [(r, at, at + 2) for at in range(end - 1) if (r := rank(piece[at : at + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, at, stop = heapq.heappop(heap)
        middle = following[at]
        if middle < 0 or middle >= end or following[middle] != stop:
            continue  # one of the two has been joined to something else since
        following[at], following[middle] = stop, -1
        if stop < end:
            before[stop] = at
            if (r := rank(piece[at : following[stop]])) is not None:
                heapq.heappush(heap, (r, at, following[stop]))
        if before[at] >= 0 and (r := rank(piece[before[at] : stop])) is not None:
            heapq.heappush(heap, (r, before[at], stop))
    ranks, at = [], 0
    while at < end:
        ranks.append(rank(piece[at : following[at]]))
        at = following[at]
    return ranks


class _Encoded(dict):
    """Little-endian ids of pieces, worked out when first asked for."""

    def __init__(self, table: TokenHash):
        self.table = table
        # merging asks for many short pairs, most of them no tokens, which a dict answers faster
        self.pairs = dict(zip(table.tokens, table.ranks, strict=True))

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        whole = self.table.get(piece)
        ids = [whole] if whole is not None else merge(piece, self.pairs.get)
        self[piece] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


@lru_cache(maxsize=1)
def _remembered(table: TokenHash) -> _Encoded:
    """Encoded pieces, shared by the tasks of a worker."""
    return _Encoded(table)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoder(table: TokenHash) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _remembered(table)
        for batch in texts.chunks(batches):
            pieces, at = pretokens.split(batch.column("text"))
            ids = [b"".join(map(known.__getitem__, pieces[a:b])) for a, b in zip(at, at[1:], strict=False)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return encode


def _decoder(table: TokenHash) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = dict(zip(table.ranks, table.tokens, strict=True))
        for batch in batches:
            found = [b"".join(map(tokens.__getitem__, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in batch.column("ids")]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.binary())], names=[*batch.schema.names, "bytes"])

    return decode


def encode(docs: DataFrame, table: TokenHash) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit numbers) of every text; special
    tokens in a text are ordinary text, and a null text has no ids."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encoder(table), "doc_id long, ids binary")


def decode(encoded: DataFrame, table: TokenHash) -> DataFrame:
    """doc_id, ids and the bytes they stand for; null ids stand for no bytes. An id that
    the rank file doesn't have is an error."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(table), "doc_id long, ids binary, bytes binary")


def round_trip(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token count and digests of each document's ids and of what they decode to."""
    table = TokenHash(read_ranks(rank_path))
    out = decode(encode(docs, table), table)
    return out.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def bpe_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Round trip of every document. ``tokenizers`` is the folder of the rank file; it
    defaults to the environment's TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return round_trip(read_table(spark, folder, "documents"), os.path.join(tokenizers, RANK_FILE))
