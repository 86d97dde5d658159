"""Packing of tokenised documents into as few fixed-length sequences as possible.

Only lengths matter for packing, and there are at most ``CAPACITY`` of them, so the
problem that the driver solves doesn't grow with the corpus: which combinations of
lengths (configurations) to use how often. Its linear program is solved by
multiplicative weights. Lengths that lag behind weigh more, a knapsack over the weights
finds the best company for every length, and each of these configurations is used for a
share of what is left. Only whole multiples are taken. Once every length has too few
pieces left to fill a sequence, the rest, a few thousand pieces at most, is packed by best
fit. Tasks then look up each piece's place.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm import pretokens, texts
from meterline.llm.tables import read_table, stored

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 1024
END_ID = 2
# Pieces of text that a worker remembers the ids of; bounds memory, not results.
REMEMBERED = 250_000
# Times that configurations are priced before all that is left may be used, and how
# strongly a length's weight falls as its share is covered.
PRICED, STEEPNESS = 4, 4.0
# Pieces of each length that configurations leave to best fit, which evens out rounding.
KEPT_BACK = 24

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones
    stand for themselves, the others are numbered from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> tuple[Tokenizer, tiktoken.Encoding, dict[bytes, bytes]]:
    """A tokenizer, a faster encoder with the same ids for pieces of ordinary text, and the
    ids of pieces seen so far, shared by the tasks of a worker. Ids must follow the order of
    merges, as they do in byte-level vocabularies."""
    tokenizer, value = Tokenizer.from_str(tokenizer_json), _byte_values()
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(value[c] for c in token): i for token, i in tokenizer.get_vocab().items() if token not in special}
    encoder = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    return tokenizer, encoder, {}


def _tokenised(tokenizer_json: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut each text's ids (with END_ID) into pieces of CAPACITY; the first may be shorter."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, encoder, known = _tokenizer(tokenizer_json)
        special = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
        for batch in texts.chunks(batches):
            parts, at = pretokens.split(batch.column("text"))
            if len(known) > REMEMBERED:
                known.clear()
            for part in set(parts).difference(known):
                ids = encoder.encode_ordinary(part.decode())
                known[part] = struct.pack(f"<{len(ids)}I", *ids)
            raw, ends = texts.utf8(batch.column("text"))
            raw = raw.tobytes()
            marked = any(token in raw for token in special)
            out = []
            for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                text = raw[ends[row] : ends[row + 1]] if marked else b""
                if marked and any(token in text for token in special):
                    ids = np.array(tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
                else:
                    ids = b"".join(map(known.__getitem__, parts[at[row] : at[row + 1]]))
                ids += END_ID.to_bytes(4, "little")
                stop = (len(ids) // 4 - 1) % CAPACITY + 1
                start = piece = 0
                while start < len(ids) // 4:
                    out.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + CAPACITY, piece + 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    return emit


def _company(lengths: np.ndarray, values: np.ndarray) -> Callable[[int], Counter]:
    """Knapsack: for every room the lengths that fit it together with the greatest value."""
    best = np.zeros(CAPACITY + 1)
    taken = np.full(CAPACITY + 1, -1)
    for room in range(1, CAPACITY + 1):
        fit = np.searchsorted(lengths, room, "right")
        best[room] = best[room - 1]
        if fit:
            worth = best[room - lengths[:fit]] + values[:fit]
            k = int(worth.argmax())
            if worth[k] > best[room]:
                best[room], taken[room] = worth[k], lengths[k]
    chosen = taken.tolist()

    def within(room: int) -> Counter:
        inside: Counter = Counter()
        while room:
            length = chosen[room]
            inside[length] += length > 0
            room -= max(length, 1)
        return +inside

    return within


def _best_fit(counts: dict[int, int]) -> Counter:
    """Configurations from packing the longest pieces first, each where it fits best."""
    room: list[int] = []
    contents: dict[int, list[Counter]] = {}
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            k = bisect_left(room, length)
            left = room.pop(k) if k < len(room) else CAPACITY
            inside = contents[left].pop() if left in contents and contents[left] and k <= len(room) and left != CAPACITY else Counter()
            inside[length] += 1
            insort(room, left - length)
            contents.setdefault(left - length, []).append(inside)
    return Counter(tuple(sorted(c.items())) for group in contents.values() for c in group)


def _configurations(left: dict[int, int]) -> Counter:
    """Configurations and how many sequences use each. Takes their pieces out of ``left``,
    until no length there can fill a sequence alone. A full sequence counts most; among
    equally full ones, long pieces and then lagging ones, as short ones fit anywhere."""
    wanted, chosen, share = dict(left), Counter(), PRICED
    while plenty := [n for n in sorted(left) if left[n] * n >= CAPACITY]:
        lag = np.exp([-STEEPNESS * (1 - left[n] / wanted[n]) for n in plenty])
        lengths = np.array(plenty)
        within = _company(lengths, lengths * (1 + (lag / 10 + lengths / CAPACITY) / 2 / CAPACITY))
        for length in sorted(left, reverse=True):
            configuration = within(CAPACITY - length)
            configuration[length] += 1
            goal = -(-left[length] // (share * configuration[length]))
            times = min(goal, *(left[n] // c for n, c in configuration.items()))
            if times:
                chosen[tuple(sorted(configuration.items()))] += times
                for n, c in configuration.items():
                    left[n] -= times * c
        left = _drop_used(left)
        share = max(share - 1, 1)
    return chosen


def _drop_used(left: dict[int, int]) -> dict[int, int]:
    for length in [n for n, count in left.items() if not count]:
        del left[length]
    return left


def plan(counts: dict[int, int]) -> list[tuple[dict[int, int], int]]:
    """Configurations (how many pieces of each length) and how many sequences use each,
    for ``counts`` pieces of each length. Every piece is used exactly once."""
    left = _drop_used({n: count - KEPT_BACK for n, count in counts.items() if count > KEPT_BACK})
    chosen = _configurations(left)
    chosen += _best_fit({n: left.get(n, 0) + min(count, KEPT_BACK) for n, count in counts.items()})
    return [(dict(items), times) for items, times in chosen.items()]


class _Places:
    """Where the pieces of each length go, by their rank among pieces of that length."""

    def __init__(self, configurations: list[tuple[dict[int, int], int]]):
        rows, used, sequence = [], Counter(), 0
        for configuration, times in configurations:
            offset = 0
            for length, each in configuration.items():
                rows.append((length << 40 | used[length], each, sequence, offset))
                used[length] += each * times
                offset += each * length
            sequence += times
        self.first, self.each, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(self.first, length << 40 | rank, "right") - 1
            rank = rank - (self.first[at] & ((1 << 40) - 1))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "rank"}
            columns["sequence_id"] = self.sequence[at] + rank // self.each[at]
            columns["offset"] = self.offset[at] + rank % self.each[at] * length
            yield pa.record_batch(columns)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0. Each length is counted in as many groups
    as there are shuffle partitions, so a common length isn't numbered by one task."""
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = dealt.groupBy("length", "group").count()
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = dealt.withColumn("within", within).join(sizes, ["length", "group"])
    return numbered.select(*pieces.columns, (F.col("before") + F.col("within") - 1).alias("rank"))


def pack(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row for each piece of a document: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.

    A null text is empty and has only the closing id. Only documents longer than
    CAPACITY are cut. Pieces of one sequence follow each other without gaps."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenise = _tokenised(file.read())
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenise, _PIECES), "token-pieces")
    # full pieces need no company: their sequences are numbered downwards from -1
    full = pieces.where(F.col("length") == CAPACITY).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    short = pieces.where(F.col("length") < CAPACITY)
    counts = {r.length: r["count"] for r in short.groupBy("length").count().collect()}
    placed = _ranked(short).mapInArrow(_Places(plan(counts)), f"{_PIECES}, sequence_id long, offset long")
    return full.unionByName(placed)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``pack`` with a tokenizer file from the folder ``tokenizers``, which defaults to
    the environment's TOKENIZER_DIR."""
    return pack(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read_table(spark, folder, "documents"))
