"""Groups of near-duplicate documents by Order MinHash.

Each text is a sequence of shingles of SHINGLE words. A sketch takes the SAMPLED
shingles with the least hashes under one of SKETCHES hash functions, each labelled with
how often it occurred before, and keeps them in the order of the text. Texts that agree
on a whole sketch are candidates, and an alignment of their shingles decides.

Within a bucket of equal sketches all texts are first aligned with one pivot, which
links most of them into classes. Links within a class change nothing, but a text may be
like a single member of another class. So every two texts of a bucket that are still in
different classes are compared as well: large buckets in blocks, where counting common
shingles leaves few pairs to align.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import texts
from meterline.llm.tables import read_table, stored, text_key

SHINGLE = 5
SIMILARITY = 0.8
# Two texts at SIMILARITY agree on a sketch with a chance of about 0.8 ** 8, so the
# chance that they agree on none of 64 is below one in 100,000.
SAMPLED, SKETCHES = 8, 64
# Texts of few shingles seldom agree on so many, so those of up to SHORT shingles have
# smaller sketches. From LEAST shingles on they have both kinds: of two similar texts the
# shorter one has at least SIMILARITY times the shingles, so they share one kind.
SAMPLED_SHORT, SKETCHES_SHORT, LEAST, SHORT = 3, 20, 32, 40
# Hashes worked on at once; bounds memory for long texts.
BLOCK = 1 << 18
# Texts of a bucket that one task compares with those of other classes, about.
TOGETHER = 512

_SEEDS = np.random.default_rng(11).integers(1, 2**63, SKETCHES + SKETCHES_SHORT, dtype=np.uint64) | np.uint64(1)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's shingles; fewer than SHINGLE words make one shingle."""
    return texts.run_hashes(words, min(SHINGLE, len(words))) if len(words) else words


def _labelled(shingles: np.ndarray) -> np.ndarray:
    """Hashes that also cover how often the same shingle occurred before."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    before = np.empty(len(order), np.uint64)
    before[order] = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return texts.join_hashes(shingles, before)


def _ordered_least(labelled: np.ndarray, seeds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each seed, a hash of the ``size`` shingles that it ranks least, in text order."""
    step = max(1, BLOCK // len(labelled))
    for at in range(0, len(seeds), step):
        seed = seeds[at : at + step, None]
        value = labelled * seed
        value ^= value >> np.uint64(29)
        value *= seed
        if len(labelled) > size:
            value = np.argpartition(value, size - 1, axis=1)[:, :size]
            chosen = labelled[np.sort(value, axis=1)]
        else:
            chosen = np.broadcast_to(labelled, value.shape)
        sketch = seed[:, 0]
        for part in chosen.T:
            sketch = texts.join_hashes(sketch, part)
        yield sketch


def sketches(shingles: np.ndarray) -> np.ndarray:
    """One hash for each sketch, of its shingles in the order of the text."""
    labelled, found = _labelled(shingles) if len(shingles) else shingles, [np.zeros(0, np.uint64)]
    if len(labelled) >= LEAST:
        found += _ordered_least(labelled, _SEEDS[:SKETCHES], SAMPLED)
    if 0 < len(labelled) <= SHORT:
        found += _ordered_least(labelled, _SEEDS[SKETCHES:], SAMPLED_SHORT)
    return np.concatenate(found).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches):
        words, at = texts.word_hashes(batch.column("text"))
        found = [sketches(_shingles(words[a:b])) for a, b in zip(at, at[1:], strict=False)]
        columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(found, pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["doc_id", "text_key", "sketches"])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text as 32-bit numbers."""
    for batch in texts.chunks(batches):
        words, at = texts.word_hashes(batch.column("text"))
        found = [_shingles(words[a:b]).astype(np.uint32).tobytes() for a, b in zip(at, at[1:], strict=False)]
        yield pa.record_batch([batch.column("text_key"), pa.array(found, pa.binary())], names=["text_key", "shingles"])


def _alike(matches: int, one: np.ndarray, other: np.ndarray) -> bool:
    return matches >= SIMILARITY * (len(one) + len(other) - matches)


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether an alignment matches enough shingles: matches / (all - matches).

    Texts that could not reach SIMILARITY whatever their order are told by counting
    alone. The alignment first tries one diagonal, then the band around it that an
    alignment of SIMILARITY can't leave."""
    if not _alike(min(len(one), len(other)), one, other):
        return False
    values, counts = np.unique(one, return_counts=True)
    at = np.minimum(np.searchsorted(values, np.sort(other)), len(values) - 1)
    hits = at[values[at] == np.sort(other)]
    if not _alike(int(np.minimum(np.bincount(hits, minlength=len(values)), counts).sum()), one, other):
        return False
    n = min(len(one), len(other))
    if _alike(int((one[:n] == other[:n]).sum()), one, other) or _alike(int((one[-n:] == other[-n:]).sum()), one, other):
        return True
    band = int((len(one) + len(other)) * (1 - SIMILARITY) / (1 + SIMILARITY)) + 1
    padded = np.concatenate([np.zeros(band, np.int64) - 1, other.astype(np.int64), np.zeros(band + len(one), np.int64) - 1])
    best = np.zeros(2 * band + 2, np.int32)  # best[k]: most matches that end on diagonal k - band
    for row, shingle in enumerate(one.tolist()):
        best[:-1] = np.maximum.accumulate(np.maximum(best[:-1] + (padded[row : row + 2 * band + 1] == shingle), best[1:]))
    return _alike(int(best.max()), one, other)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("own"), batch.column("pivots"), strict=True)
        alike = [similar(np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)) for a, b in pairs]
        yield pa.record_batch([batch.column("text_key"), batch.column("pivot"), pa.array(alike, pa.bool_())], names=["text_key", "pivot", "alike"])


def _with_pivots(members: DataFrame) -> DataFrame:
    """The members of buckets that have more than one, each with its bucket's pivot: the
    text that shares sketches with the most others, as many edits of one text are like
    that text but not like each other."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "bucket"), "shared-sketches")
    weights = shared.groupBy("text_key").agg(F.sum("size").alias("weight"))
    most = F.max(F.struct("weight", "text_key")).alias("most")
    pivots = shared.join(weights, "text_key").groupBy("bucket").agg(most).select("bucket", F.col("most.text_key").alias("pivot"))
    return shared.drop("size").join(pivots, "bucket")


def _links_between(table: pa.Table) -> pa.Table:
    """Links between texts of different classes in one block of a bucket. Texts that
    visit the block are compared with those at home there; of two visiting texts, the
    one with the greater key counts as at home. Once a link joins two classes, they are
    one."""
    keys, labels = table.column("text_key").to_numpy(), table.column("label").to_numpy().copy()
    visits, home = (np.array(table.column(name).to_pylist(), bool) for name in ("visits", "home"))
    own = [np.frombuffer(s.as_py(), np.uint32) for s in table.column("own")]
    sizes, at_home, found = np.array([len(s) for s in own]), np.flatnonzero(home), []
    numbers = np.unique(np.concatenate([_labelled(s.astype(np.uint64)) for s in own]), return_inverse=True)[1]
    parts = np.split(numbers, np.cumsum(sizes)[:-1])
    if len(at_home):
        there, starts = np.concatenate([parts[k] for k in at_home]), np.cumsum(sizes[at_home]) - sizes[at_home]
        has = np.zeros(numbers.max() + 1, bool)
        for one in np.flatnonzero(visits):
            has[parts[one]] = True
            common = np.add.reduceat(has[there], starts, dtype=np.int64)
            has[parts[one]] = False
            near = common >= SIMILARITY * (sizes[one] + sizes[at_home] - common)
            near &= (labels[at_home] != labels[one]) & (~visits[at_home] | (keys[at_home] > keys[one]))
            for other in at_home[near]:
                if labels[other] != labels[one] and similar(own[one], own[other]):
                    found.append((keys[one], keys[other]))
                    labels[labels == labels[other]] = labels[one]
    one, other = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"text_key": pa.array(one), "pivot": pa.array(other)})


def _across_classes(paired: DataFrame, labels: DataFrame, own: DataFrame) -> DataFrame:
    """Links between texts that share a bucket but not a class. ``paired`` has the
    texts of each bucket without its pivot, which was compared with all of them.

    Each text is at home in one block of its bucket. Those outside the bucket's largest
    class visit all blocks, so that they meet every text of another class."""
    rest = paired.join(labels, "text_key", "left").select("bucket", "text_key", F.coalesce("label", "text_key").alias("label"))
    sizes = rest.groupBy("bucket", "label").agg(F.count("*").alias("size"))
    largest = F.max(F.struct("size", "label"))["label"].alias("largest")
    blocks = F.ceil(F.sum("size") / TOGETHER).alias("blocks")
    mixed = sizes.groupBy("bucket").agg(largest, blocks, F.count("*").alias("classes")).where("classes > 1")
    placed = rest.join(mixed, "bucket").select(
        "bucket", "text_key", "label", "blocks", (F.col("label") != F.col("largest")).alias("visits"),
        F.pmod(F.xxhash64("text_key", "bucket"), F.col("blocks")).alias("at"),
    )
    to = F.when(F.col("visits"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("at"))
    met = placed.withColumn("block", F.explode(to)).withColumn("home", F.col("block") == F.col("at"))
    met = met.select("bucket", "block", "text_key", "label", "visits", "home").join(own, "text_key")
    return met.groupBy("bucket", "block").applyInArrow(_links_between, "text_key long, pivot long")


def classes(docs: DataFrame, found: DataFrame) -> DataFrame:
    """text_key and label of texts that are like another one; a class has one label.
    ``found`` has each text's sketches."""
    nodes = found.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.min("sketches").alias("sketches"))
    members = nodes.select("text_key", F.explode(F.array_distinct("sketches")).alias("bucket"))
    buckets = stored(_with_pivots(members), "sketch-buckets")
    shared = buckets.select("text_key").distinct()
    first = found.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).join(shared, "text_key")
    whole = docs.select(_id().alias("doc_id"), text_key().alias("text_key"), "text")
    chosen = whole.join(first, ["doc_id", "text_key"], "left_semi").select("text_key", "text")
    known = stored(chosen.mapInArrow(_sequences, "text_key long, shingles binary").dropDuplicates(["text_key"]), "shingles")
    own = known.select("text_key", F.col("shingles").alias("own"))
    theirs = known.select(F.col("text_key").alias("pivot"), F.col("shingles").alias("pivots"))
    paired = buckets.where("text_key != pivot")
    both = paired.select("text_key", "pivot").distinct().join(own, "text_key").join(theirs, "pivot")
    judged = both.mapInArrow(_verify, "text_key long, pivot long, alike boolean")
    links = stored(judged.where("alike").select("text_key", "pivot"), "links")
    labels = components(links)
    more = stored(_across_classes(paired, labels, own).distinct(), "links")
    return labels if more.isEmpty() else components(links.unionByName(more))


def components(edges: DataFrame) -> DataFrame:
    """text_key and the least text_key that it is linked with, directly or not."""
    pairs = edges.select(F.explode(F.array(F.struct(F.col("text_key").alias("a"), F.col("pivot").alias("b")), F.struct(F.col("pivot").alias("a"), F.col("text_key").alias("b")))).alias("e")).select("e.*")
    pairs = stored(pairs.distinct(), "links")
    labels = stored(pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = pairs.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, "a").select("a", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        # follow the label's own label, which halves the way to the least one
        ahead = labels.select(F.col("a").alias("label"), F.col("label").alias("ahead"))
        after = closer.join(ahead, "label").select("a", F.least("label", "ahead").alias("label"), "old")
        after = stored(after, "labels")
        labels = after.select("a", "label")
        if after.where("label != old").isEmpty():
            return labels.withColumnRenamed("a", "text_key")


def _id():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))


def groups(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, class_id and class_key of every document. The last two are those
    of the class's first document by id; documents without an id come first.

    Equal texts are of one class, null being equal to empty. Texts without words are
    like no other text."""
    texts_ = docs.withColumn("text", F.coalesce("text", F.lit("")))
    rows = texts_.select(_id().alias("doc_id"), text_key().alias("text_key"), "text")
    found = stored(rows.mapInArrow(_sketch, "doc_id long, text_key long, sketches array<long>"), "sketches")
    labels = classes(texts_, found)
    marked = found.select("doc_id", "text_key").join(labels, "text_key", "left").withColumn("label", F.coalesce("label", "text_key"))
    first = marked.groupBy("label").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    return marked.join(first, "label").select("doc_id", "text_key", F.col("first.doc_id").alias("class_id"), F.col("first.text_key").alias("class_key"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The first document of each class, with all its columns."""
    first = groups(docs).select(F.struct(F.col("class_id").alias("doc_id"), F.col("class_key").alias("text_key")).alias("key")).distinct()
    whole = docs.select(F.struct("*").alias("row"), F.struct(_id().alias("doc_id"), text_key(F.coalesce("text", F.lit(""))).alias("text_key")).alias("key"))
    return whole.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document: the id of its first member."""
    found = groups(read_table(spark, folder, "documents"))
    given = F.when(F.col("doc_id") > -(2**63), F.col("doc_id"))
    return found.select(given.alias("doc_id"), F.when(F.col("class_id") > -(2**63), F.col("class_id")).alias("class_id"))
