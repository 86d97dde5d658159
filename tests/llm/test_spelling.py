"""Spelling variants against comparing all words. Misspelt words are made up for the test."""

from __future__ import annotations

import random

from meterline.llm.spelling import letter_runs, spelling_forms


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_all_pairs_of_random_words(spark):
    rng = random.Random(1)
    counts: dict[str, int] = {}
    while len(counts) < 500:
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(6, 10)))
        counts[word] = rng.choice([1, 2, 3, 20, 30, 250, 2600])
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    got = {r.word: r for r in spelling_forms(spark.createDataFrame(rows, "word string")).collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert set(got) == set(words)
    forms = {}
    for w in words:
        near = [x for x in words if _one_edit(w, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 10 * words[w]:
            forms[w] = best
        assert got[w].n_near == len(near)
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        assert (got[w].form, got[w].root, got[w].n, got[w].form_n) == (forms.get(w), root, n, words.get(forms.get(w)))
    assert any(forms.get(f) for f in forms.values())


def test_runs_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Ünique ÀB1cd"), (2, None), (3, ""), (None, "x" * 1_200_000)], "doc_id long, text string")
    got = [(r.doc_id, r.run) for r in letter_runs(docs).collect()]
    assert got == [(1, "Ünique"), (1, "Àb"), (1, "cd"), (None, "x" * 1_200_000)]
    words = spark.createDataFrame([(w, 0) for w in ("pay$able", "pay$able", None, "", "singular", "repeated", "repeated")], "word string, n int")
    assert [tuple(r) for r in spelling_forms(words).collect()] == [("repeated", None, "repeated", 2, 0, None)]
    assert spelling_forms(words.limit(0)).count() == 0
