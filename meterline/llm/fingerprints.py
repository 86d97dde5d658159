"""Locality-sensitive document fingerprints from byte statistics.

Byte triplets are hashed to ``BUCKETS`` counters. The digest keeps, for each counter,
in which quartile of all counters it lies, and the text's length on a logarithmic
scale. Texts that share most of their content differ in few quartiles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import texts
from meterline.llm.tables import read_table, text_key

BUCKETS = 1024
# Distances of a triplet's second and third byte from its first. They reach over a
# syllable, which tells texts of one language apart better than adjacent bytes do.
SECOND, THIRD = 3, 7
# Lengths count in steps of a tenth; this many steps apart is the largest difference.
LENGTH_STEP, LENGTH_BOUND = math.log(1.1), 48
# Ranges of ids for each shuffle partition, so that hashing them spreads rows evenly.
RANGES_PER_PARTITION = 8

_HASH = np.random.default_rng(1).integers(0, BUCKETS, (3, 256)).astype(np.uint16)


def digest(text: bytes) -> bytes:
    """One length byte, then two bits for each bucket."""
    data = np.frombuffer(text, np.uint8)
    n = max(0, len(data) - THIRD)
    counts = np.zeros(BUCKETS, np.int64)
    for lo in range(0, n, texts.BLOCK_BYTES):
        hi = min(n, lo + texts.BLOCK_BYTES)
        bucket = _HASH[0][data[lo:hi]] ^ _HASH[1][data[lo + SECOND : hi + SECOND]] ^ _HASH[2][data[lo + THIRD : hi + THIRD]]
        counts += np.bincount(bucket, minlength=BUCKETS)
    ranked = np.sort(counts)
    quartile = sum((counts > ranked[BUCKETS * q // 4 - 1]).astype(np.uint8) for q in (1, 2, 3))
    packed = quartile[0::4] | quartile[1::4] << 2 | quartile[2::4] << 4 | quartile[3::4] << 6
    return bytes([min(255, round(math.log(len(data) + 1) / LENGTH_STEP))]) + packed.tobytes()


_QUARTILE_STEPS = np.array(
    [[sum(abs((a >> s & 3) - (b >> s & 3)) for s in (0, 2, 4, 6)) for b in range(256)] for a in range(256)], np.uint8
)


def likeness(one: bytes, other: bytes) -> float:
    """1 for equal digests, 0 for the largest difference: quartile steps of all
    buckets plus the bounded difference in length."""
    steps = int(_QUARTILE_STEPS[np.frombuffer(one, np.uint8, offset=1), np.frombuffer(other, np.uint8, offset=1)].sum())
    length = min(LENGTH_BOUND, abs(one[0] - other[0]))
    return 1 - (steps + length) / (3 * BUCKETS + LENGTH_BOUND)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches):
        found = [digest((t.as_py() or "").encode()).hex() for t in batch.column("text")]
        yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.string())], names=["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hex) of every document; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_digests, "doc_id long, fingerprint string")


def in_runs(docs: DataFrame) -> DataFrame:
    """Rows (part, borrowed, doc_id, text) such that, sorted, each document is followed
    by the next one in descending order of doc_id, and the last by the first.

    Ids are cut into ranges of about equal size. Each range also borrows the first
    document of the range below, so no task needs more than its own ranges."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("text_key"))
    rows = rows.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.col("doc_id").cast("double").alias("place")).approxQuantile(
        "place", [k / ranges for k in range(1, ranges)], 0.5 / ranges
    )
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) == 2:
        rows = rows.withColumn("part", F.lit(0.0))
    else:
        rows = Bucketizer(splits=splits, inputCol="place", outputCol="part").transform(rows)
    head = F.max(F.struct(F.col("place"), "text_key")).alias("head")
    heads = sorted((r.part, r.head.place, r.head.text_key) for r in rows.groupBy("part").agg(head).collect())
    above = [(place, key, heads[(k + 1) % len(heads)][0]) for k, (_, place, key) in enumerate(heads)]
    lent = spark.createDataFrame(above, "place double, text_key long, lent double")
    rows = rows.join(F.broadcast(lent), ["place", "text_key"], "left")
    own = F.struct(F.col("part"), F.lit(False).alias("borrowed"))
    parts = F.when(F.col("lent").isNull(), F.array(own)).otherwise(
        F.array(own, F.struct(F.col("lent").alias("part"), F.lit(True).alias("borrowed")))
    )
    return rows.select(F.explode(parts).alias("at"), "doc_id", "text", "text_key").select("at.*", "doc_id", "text", "text_key")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document and its edited text, with the row that follows."""
    before = None
    for batch in texts.chunks(batches):
        out = []
        for part, borrowed, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "borrowed", "doc_id", "text")), strict=True):
            text = text or ""
            mark = digest(text.encode())
            if before and before[0] == part and not before[1]:
                _, _, own_id, own, own_mark = before
                half = len(own) // 2
                edited = (own[: len(own) - half] + text[:half]).encode()
                edited_mark = digest(edited)
                out.append(
                    (own_id, len(own), hashlib.sha256(edited).hexdigest(), own_mark.hex(), edited_mark.hex(), likeness(own_mark, edited_mark), likeness(own_mark, mark))
                )
            before = part, borrowed, doc_id, text, mark
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How the fingerprint reacts to edits: each document is compared with a copy whose
    second half is replaced by the next document's beginning, and with that document.

    Null texts count as empty, documents without an id come last; of documents with
    the same id, the order of their texts' hashes decides which is next."""
    order = ["part", "borrowed", F.desc_nulls_last("doc_id"), F.desc("text_key")]
    dealt = in_runs(docs).repartition("part").sortWithinPartitions(*order)
    return dealt.select("part", "borrowed", "doc_id", "text").mapInArrow(
        _compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    return edit_sensitivity(read_table(spark, folder, "documents"))
