"""The language model against a slow one that keeps its contexts in dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import language_model as lm

SCHEMA = "doc_id long, text string"


def _bytes(text):
    return b" ".join([*(text or "").encode().lower().split(), b""]) + b" "


def _followers(texts):
    found = defaultdict(Counter)
    for text in texts:
        data = bytes(lm.ORDER) + _bytes(text)
        for i in range(lm.ORDER, len(data)):
            for length in range(lm.ORDER + 1):
                found[data[i - length : i]][data[i]] += 1
    return found


def _probability(found, context, byte):
    p, gone = 1.0, set()
    for start in range(lm.ORDER + 1):
        here = {b: n for b, n in found[context[start:]].items() if b not in gone}
        total = sum(here.values())
        if byte in here:
            return p * (here[byte] - 0.5) / total
        if here:
            p *= len(here) / 2 / total
            gone |= set(here)
    return p / (256 - len(gone))


def _made_up_texts():
    rng = random.Random(2)
    parts = ["an", "tion", "re", "é", "the", "Ou", "x"]
    texts = [" ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    return [*texts, None, "", " \n", "the the", "the the", "never\x00seen ÿ"]


@pytest.mark.parametrize("frequent", [None, 20])
def test_scores_equal_the_slow_model(spark, monkeypatch, frequent):
    if frequent:  # nearly everything takes the way of rare strings and words
        monkeypatch.setattr(lm, "FREQUENT_STRINGS", frequent)
        monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    texts = _made_up_texts()
    docs = spark.createDataFrame([(i // 2 * 2, t, 0) for i, t in enumerate(texts)], SCHEMA + ", `n.known` int")
    got = sorted(lm.score_texts(docs, F.col("doc_id") % 3 != 0).collect(), key=lambda r: (r.doc_id, r.score))
    learned = [t for i, t in enumerate(texts) if i // 2 * 2 % 3 != 0]
    found = _followers(learned)
    words = Counter(w for t in learned for w in [*(t or "").encode().lower().split(), b""])
    total = sum(words.values())
    want = []
    for i, text in enumerate(texts):
        data = bytes(lm.ORDER) + _bytes(text)
        score = sum(math.log10(_probability(found, data[j - lm.ORDER : j], data[j])) for j in range(lm.ORDER, len(data)))
        tokens = [*(text or "").encode().lower().split(), b""]
        base = sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in tokens)
        want.append((i // 2 * 2, score, len(tokens), sum(w in words for w in tokens), total, base))
    want.sort()
    assert len(got) == len(want)
    for r, w in zip(got, want, strict=True):
        assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == (w[0], *w[2:5])
        assert r.score == pytest.approx(w[1]) and r.base_score == pytest.approx(w[5])


def test_probabilities_add_up_to_one():
    codes = np.concatenate([c for c, _ in lm._strings([lm._words(b"the theory of the thin tin")])]).astype(np.int64)
    strings, n = np.unique(codes, return_counts=True)
    for context in {*(strings >> 8).tolist(), 0x7A7A7A7468}:
        every = (context << 8) + np.arange(256)
        new = np.setdiff1d(every, strings)
        merged = np.concatenate([strings, new])
        scores = lm.log_probabilities(merged, np.concatenate([n, np.zeros(len(new), int)]), lm.short_levels(strings, n))
        assert (10 ** scores[np.isin(merged, every)]).sum() == pytest.approx(1)


def test_long_text_and_empty_table(spark):
    text = "lorem ipsum " * 200_000
    got = lm.score_texts(spark.createDataFrame([(1, text), (2, "lorem ipsum")], SCHEMA), F.lit(True)).orderBy("doc_id").collect()
    assert got[0].n_tokens == 400_001 and got[0].score / 400_001 > -0.01
    assert lm.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    untrained = lm.score_texts(spark.createDataFrame([(1, "ab")], SCHEMA), F.lit(False)).first()
    assert untrained.score == pytest.approx(-4 * math.log10(256)) and untrained.n_known == 0
