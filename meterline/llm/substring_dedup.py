"""Removal of long word passages that occur earlier in the corpus.

The passages are found with suffix trees that are never built whole. Suffixes are
dealt to groups by a prefix, and each group's subtree is cut at a depth of
``WINDOW`` words: suffixes below one node at that depth begin with the same window,
and every suffix of such a node but the earliest starts a repeat.

* The prefix of a window is its least run of ``PREFIX`` words by hash. Neighbouring
  windows mostly share it, so they travel as one row.
* A prefix that many documents share (a common line) is replaced by the whole
  window, so that its suffixes spread over many groups.
* Windows that repeat within one task's chunk are settled there. A passage that a
  third of all documents share thus reaches its group once for each chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm import texts
from meterline.llm.tables import read_table, text_key

WINDOW = 20
PREFIX = 8
# Bytes kept of a window's hash; its group's 8-byte prefix hash adds to them.
DEPTH_BYTES = 5
# Share of documents that is read to find common prefixes, and how often one must
# occur there. It decides how suffixes are grouped, never which repeats are found.
PREFIX_SAMPLE = 0.01
COMMON_PREFIX = 8

_SUFFIXES = "prefix long, doc_id long, text_key long, start int, windows binary, known int"
_REPEATS = "doc_id long, text_key long, start int, words int"


def _least(prefixes: np.ndarray, count: int) -> np.ndarray:
    """Least of each ``count`` neighbouring prefixes."""
    size = 1
    while size * 2 <= count:
        prefixes, size = np.minimum(prefixes[:-size], prefixes[size:]), size * 2
    rest = count - size
    return np.minimum(prefixes[: len(prefixes) - rest], prefixes[rest:]) if rest else prefixes


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window within one text: its hash, its prefix, its row and its start."""
    words, at = texts.word_hashes(batch.column("text"))
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    row = np.repeat(np.arange(batch.num_rows), np.diff(at))
    inside = np.flatnonzero(row[: len(words) - WINDOW + 1] == row[WINDOW - 1 :])
    prefix = _least(texts.run_hashes(words, PREFIX), WINDOW - PREFIX + 1)
    return texts.run_hashes(words, WINDOW)[inside], prefix[inside], row[inside], inside - at[row[inside]]


def _suffixes(common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of neighbouring windows with the same prefix. ``known`` counts windows
    that are already known to start earlier; such rows carry no hashes."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            batch = batch.take(pc.sort_indices(batch, [("doc_id", "ascending")], null_placement="at_start"))
            window, prefix, row, start = _windows(batch)
            if not len(window):
                continue
            ids = batch.column("doc_id").fill_null(-(2**63)).to_numpy(zero_copy_only=False)
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            _, first, same = np.unique(window, return_index=True, return_inverse=True)
            first = first[same]
            known = (ids[row] != ids[row[first]]) | (start != start[first])
            prefix = np.where(np.isin(prefix, common), window, prefix)
            cut = np.flatnonzero(
                (row[1:] != row[:-1]) | (known[1:] != known[:-1]) | ((prefix[1:] != prefix[:-1]) & ~known[1:])
            )
            begin = np.append(0, cut + 1)
            length = np.diff(np.append(begin, len(window)))
            told = known[begin]
            blob = window.view(np.uint8).reshape(-1, 8)[~known, :DEPTH_BYTES].tobytes()
            ends = np.append(0, np.cumsum(np.where(told, 0, length) * DEPTH_BYTES)).astype(np.int32)
            yield pa.record_batch(
                {
                    "prefix": prefix[begin].view(np.int64),
                    "doc_id": pa.array(ids[row[begin]], mask=batch.column("doc_id").is_null().to_numpy(False)[row[begin]]),
                    "text_key": keys[row[begin]],
                    "start": start[begin].astype(np.int32),
                    "windows": pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(blob)]),
                    "known": np.where(told, length, 0).astype(np.int32),
                }
            )

    return emit


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each prefix once for each text."""
    for batch in texts.chunks(batches):
        _, prefix, row, _ = _windows(batch)
        pairs = np.unique(np.stack([prefix, row.astype(np.uint64)]), axis=1)[0] if len(prefix) else prefix
        yield pa.record_batch({"prefix": pairs.view(np.int64)})


def common_prefixes(docs: DataFrame) -> np.ndarray:
    """Prefixes that many documents share. As each must occur in a fixed share of
    the sampled texts, their number doesn't grow with the corpus."""
    sample = docs.select("text").sample(PREFIX_SAMPLE, seed=7)
    counts = sample.mapInArrow(_prefixes, "prefix long").groupBy("prefix").count()
    total = sample.count()
    least = max(COMMON_PREFIX, total // 1000)
    return np.array([r.prefix for r in counts.where(F.col("count") >= least).collect()], np.int64).view(np.uint64)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches so that no prefix's rows are parted."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        prefix = batch.column("prefix").to_numpy()
        cut = int(np.searchsorted(prefix, prefix[-1])) if len(prefix) else 0
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that start earlier too, from the subtrees of sorted prefixes."""
    for batch in _whole_groups(batches):
        known = batch.column("known").to_numpy()
        length = batch.column("windows").combine_chunks() if isinstance(batch.column("windows"), pa.ChunkedArray) else batch.column("windows")
        length = pc.binary_length(length).to_numpy(zero_copy_only=False) // DEPTH_BYTES
        row = np.repeat(np.arange(batch.num_rows), length)
        node = np.zeros((len(row), 8), np.uint8)
        node[:, :DEPTH_BYTES] = np.frombuffer(b"".join(batch.column("windows").to_pylist()), np.uint8).reshape(-1, DEPTH_BYTES)
        node = node.view(np.uint64).ravel()
        prefix = batch.column("prefix").to_numpy()[row]
        doc = batch.column("doc_id").fill_null(-(2**63)).to_numpy(zero_copy_only=False)[row]
        start = batch.column("start").to_numpy()[row] + np.arange(len(row)) - (np.cumsum(length) - length)[row]
        order = np.lexsort((start, doc, node, prefix))
        new = np.ones(len(row), bool)
        new[1:] = (node[order[1:]] != node[order[:-1]]) | (prefix[order[1:]] != prefix[order[:-1]])
        head = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(row) else order
        repeated = np.zeros(len(row), bool)
        repeated[order] = (doc[order] != doc[head]) | (start[order] != start[head])
        found = np.flatnonzero(repeated)
        if len(found):
            begin = np.append(0, np.flatnonzero((np.diff(found) != 1) | (np.diff(row[found]) != 0)) + 1)
            runs = np.diff(np.append(begin, len(found)))
            begin = found[begin]
        else:
            begin, runs = found, found
        told = np.flatnonzero(known)
        rows = np.concatenate([row[begin], told])
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").take(pa.array(rows)),
                "text_key": batch.column("text_key").take(pa.array(rows)),
                "start": np.concatenate([start[begin], batch.column("start").to_numpy()[told]]).astype(np.int32),
                "words": np.concatenate([runs, known[told]]).astype(np.int32) + np.int32(WINDOW - 1),
            }
        )


def repeats(docs: DataFrame) -> DataFrame:
    """Runs of words (doc_id, text_key, start, words) that are covered by windows of
    WINDOW words which also start earlier: in a document with a smaller id, or
    earlier in the same one."""
    common = common_prefixes(docs)
    rows = docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("text_key"))
    suffixes = rows.mapInArrow(_suffixes(common), _SUFFIXES)
    # settled rows need no group, so they are dealt out by document
    group = F.when(F.col("known") > 0, F.xxhash64("doc_id", "start")).otherwise(F.col("prefix"))
    dealt = suffixes.withColumn("prefix", group).repartition("prefix").sortWithinPartitions("prefix")
    return dealt.mapInArrow(_subtrees, _REPEATS)


def _kept(words: list[bytes], starts: list[int] | None, lengths: list[int] | None) -> tuple[bytes, int]:
    """The words outside all repeats, joined by blanks, and how many were removed."""
    if not starts:
        return b" ".join(words), 0
    steps = np.zeros(len(words) + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.add(starts, lengths), -1)
    keep = np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()
    return b" ".join([words[i] for i in keep]), len(words) - len(keep)


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kept text and counts; ``row`` passes through untouched."""
    for batch in texts.chunks(batches):
        kept, removed, total = [], [], []
        found = zip(batch.column("text"), batch.column("starts").to_pylist(), batch.column("lengths").to_pylist(), strict=True)
        for text, starts, lengths in found:
            words = (text.as_py() or "").encode().split()
            left, gone = _kept(words, starts, lengths)
            kept.append(left.decode())
            removed.append(gone)
            total.append(len(words))
        yield pa.record_batch(
            [batch.column("row"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            names=["row", "kept", "n_words", "n_removed"],
        )


def _with_repeats(docs: DataFrame, row) -> DataFrame:
    """Each document's ``row`` with its kept text and its word counts."""
    spans = repeats(docs).groupBy("doc_id", "text_key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("words").alias("lengths")
    )
    spans = spans.select(F.struct("doc_id", "text_key").alias("key"), "starts", "lengths")
    whole = docs.select(row.alias("row"), F.struct(F.col("doc_id").cast("long"), text_key().alias("text_key")).alias("key"), "text")
    joined = whole.join(spans, whole["key"].eqNullSafe(spans["key"]), "left").select("row", "text", "starts", "lengths")
    schema = T.StructType([joined.schema["row"]]).add("kept", T.StringType())
    return joined.mapInArrow(_rewrite, schema.add("n_words", T.LongType()).add("n_removed", T.LongType()))


def removed_passages(docs: DataFrame) -> DataFrame:
    """doc_id, text without repeated passages, n_words and n_removed of each document.

    A null text has no words. Documents without an id come before all others. Rows
    with the same id and text are one document, so they don't repeat each other."""
    out = _with_repeats(docs, F.struct("doc_id"))
    return out.select("row.doc_id", F.col("kept").alias("text"), "n_words", "n_removed")


def drop_passages(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, with repeated passages cut out of ``text`` and
    ``n_chars`` (where present) brought up to date. A document that loses nothing
    keeps its text as it was; one that loses every word goes."""
    others = [c for c in docs.columns if c != "text"]
    out = _with_repeats(docs, F.struct("text", *["`" + c.replace("`", "``") + "`" for c in others]))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    values = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in others else {})
    left = out.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return left.select(*[values.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier copies, and a digest of the rest."""
    out = removed_passages(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
