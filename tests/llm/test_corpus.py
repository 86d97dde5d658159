"""Corpus operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers

from meterline.llm import (
    bpe,
    chat_format,
    fingerprints,
    line_dedup,
    near_dedup,
    packing,
    pretokens,
    quality_rules,
    substring_dedup,
    toxicity,
    url_rules,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string"
WORD = r"[^\x20\x09-\x0D]+"


def _words(rng, n):
    return [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice("aeiou") for _ in range(n)]


@pytest.fixture(scope="module")
def made():
    """Invented documents: copies, near copies, shared passages, nulls, blanks, other
    scripts, a long text; ids out of order."""
    rng = random.Random(3)
    passage, long = " ".join(_words(rng, 30)), " ".join(_words(rng, 4000))
    base = [_words(rng, 120) for _ in range(6)]
    near = base[0].copy()
    near[60] = "changed"
    found = [" ".join(w) for w in base]
    found += [found[0], " ".join(near), f"{found[1]}\n{passage}\nend of it", f"so {passage} then {passage}", long, long + " more"]
    found += [None, "", " \n\t ", "one", "one", "é ß 漢字 😀 don't we'll  x", "a b\na b\nc d\na b\nc d", "A\n\nB\nC\n\nA\n\nB"]
    ids = list(range(100, 100 + len(found)))
    rng.shuffle(ids)
    return dict(zip(ids, found, strict=True))


@pytest.fixture(scope="module")
def docs(spark, made):
    # the last two columns have names that the operators use inside
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "k", "r") for i, t in made.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def _removed(texts, units, size):
    """Units (words or lines) left after removing windows of ``size`` seen earlier."""
    seen, left = set(), {}
    for i in sorted(texts):
        own = units(texts[i] or "")
        gone = set()
        for at in range(len(own) - size + 1):
            window = tuple(own[at : at + size])
            gone |= set(range(at, at + size)) if window in seen else set()
            seen.add(window)
        left[i] = [u for at, u in enumerate(own) if at not in gone], len(own), len(gone)
    return left


def test_passages(docs, none, made):
    want = {i: (" ".join(u), n, gone) for i, (u, n, gone) in _removed(made, lambda t: re.findall(WORD, t), 20).items()}
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substring_dedup.removed_passages(docs).collect()}
    assert got == want and any(gone for *_, gone in want.values())
    out = substring_dedup.drop_passages(docs)
    assert out.columns == docs.columns
    assert {r.doc_id for r in out.collect()} == {i for i, (_, n, gone) in want.items() if not gone or gone < n}
    assert substring_dedup.drop_passages(none).count() == 0


def test_lines(docs, none, made):
    for size, options in ((1, {}), (2, {"min_lines": 2}), (3, {"min_lines": 3})):
        lines = _removed(made, lambda t: [x for x in t.split("\n") if re.search(WORD, x)], size)
        got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.deduplicated(docs, **options).collect()}
        assert got == {i: ("\n".join(u), n, gone) for i, (u, n, gone) in lines.items()}
    assert line_dedup.drop_lines(docs).columns == docs.columns and line_dedup.drop_lines(none).count() == 0


def _common(a, b):
    return next((at for at, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_suffix_array_of_lines(spark):
    texts = ["abcdefgxab", "zbcdefgy", "abcdefgxab", "ab", "cdefgxq", "q", None]  # a letter is a line
    rows = [(i if i else None, "\n".join(t) if t else t) for i, t in enumerate(texts)]
    found = line_dedup.suffix_array(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ranked = sorted((r.rank, texts[r.doc.doc_id or 0][r.start :], r.doc.doc_id or 0, r.start, r.copied) for r in found)
    for at, (rank, text, doc, start, copied) in enumerate(ranked):
        others = [_common(text, t[s:]) for d, t in enumerate(texts) if t for s in range(len(t)) if (d, s) != (doc, start)]
        near = [_common(text, ranked[k][1]) for k in (at - 1, at + 1) if 0 <= k < len(ranked)]
        assert max(near) == max(others)
        assert all((rank == other[0]) == (text == other[1]) for other in ranked)
        earlier = [_common(text, t[s:]) for d, t in enumerate(texts) if t for s in range(len(t)) if (d, s) < (doc, start)]
        assert copied <= max(earlier, default=0) < 2 * copied + (not copied)


def test_a_repeated_line_goes_whatever_its_neighbours(spark):
    rows = [(1, "first\nshared line\nsecond"), (2, "third\nshared line\nfourth"), (3, "shared line")]
    found = line_dedup.drop_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "third\nfourth"}


def test_near_copies(docs, none, made):
    texts = {i: t or "" for i, t in made.items()}
    classes = {r.doc_id: r.class_id for r in near_dedup.groups(docs).collect()}
    shingles = {i: Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if (w := t.split()) else Counter() for i, t in texts.items()}
    for i in texts:
        for j in texts:
            common = (shingles[i] & shingles[j]).total()
            alike = common and common >= 0.8 * (shingles[i] | shingles[j]).total()
            assert (classes[i] == classes[j]) == bool(alike or texts[i] == texts[j])
    kept = near_dedup.drop_near_copies(docs)
    assert {r.doc_id for r in kept.collect()} == set(classes.values()) and kept.columns == docs.columns
    assert near_dedup.drop_near_copies(none).count() == 0


def _changed(words, places, mark):
    return [f"{mark}{at}" if at in places else w for at, w in enumerate(words)]


def _one_class(spark, texts):
    """Whether texts that differ in single words are all of one class."""
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    return {r.class_id for r in near_dedup.groups(rows).collect()} == {0}


def _like(one, other):
    a, b = (Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)) for w in (one, other))
    return (a & b).total() >= 0.8 * (a | b).total()


def test_near_copies_linked_only_through_a_borderline_member(spark):
    # made-up texts: each y is like its own x, which is one word away from the base,
    # but like no other text
    rng = random.Random(6)
    base = [f"w{k}" for k in range(600)]
    texts = [base]
    for k in range(40):
        places = rng.sample(range(5, 595, 10), 14)
        x = _changed(base, places[:1], f"x{k}-")
        texts += [x, _changed(x, places[1:], f"y{k}-")]
    for k, y in enumerate(texts[2::2]):
        assert [at for at, t in enumerate(texts) if _like(t, y)] == [2 * k + 1, 2 * k + 2]
    assert _one_class(spark, texts)


def test_near_copies_like_few_members_of_a_large_class(spark, monkeypatch):
    # made-up texts: two groups of near copies, linked by one text between them, and
    # texts that are each like one member of the smaller group only
    rng = random.Random(7)
    base = [f"w{k}" for k in range(600)]
    apart = rng.sample(range(5, 595, 10), 20)
    free = [at for at in range(5, 595, 10) if at not in apart]
    other = _changed(base, apart, "o")
    texts = [base, _changed(base, apart[:10], "o"), other] + [_changed(base, [at], "a") for at in free]
    for k in range(25):
        places = rng.sample(free, 14)
        member = _changed(other, places[:1], f"m{k}-")
        texts += [member, _changed(member, places[1:], f"z{k}-")]
        assert [_like(t, texts[-1]) for t in texts].count(True) == 2
    assert _one_class(spark, texts)
    monkeypatch.setattr(near_dedup, "TOGETHER", 10)
    assert _one_class(spark, texts)


def test_fingerprints(docs, none, made):
    order = sorted(made, reverse=True)
    got = {r.doc_id: r for r in fingerprints.edit_sensitivity(docs).collect()}
    for k, i in enumerate(order):
        text, after = made[i] or "", made[order[(k + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = (text[: len(text) - half] + after[:half]).encode()
        assert got[i].edited_sha256 == hashlib.sha256(edited).hexdigest()
        assert got[i].fingerprint == fingerprints.digest(text.encode()).hex() and 0 <= got[i].near_next <= 1
    assert fingerprints.edit_sensitivity(none).count() == 0


def test_quality_measures(docs, none, made):
    for r in quality_rules.ledger(docs).collect():
        text = made[r.doc_id] or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
    assert quality_rules.keep_good(docs).columns == docs.columns and quality_rules.keep_good(none).count() == 0
    short = {r.rule: r for r in quality_rules.ablations(quality_rules.ledger(docs)).collect()}["too_short"]
    assert short.failing >= short.only_by_this > 0


def test_bpe_round_trip_and_packing(docs, none, made):
    tiktoken = pytest.importorskip("tiktoken")
    folder = os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(os.path.join(folder, bpe.RANK_FILE))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    coder = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    ids = {i: b"".join(x.to_bytes(4, "little") for x in coder.encode_ordinary(t or "")) for i, t in made.items()}
    table = bpe.TokenHash(ranks)
    assert {r.doc_id: (bytes(r.ids), bytes(r.bytes)) for r in bpe.decode(bpe.encode(docs, table), table).collect()} == {
        i: (ids[i], (t or "").encode()) for i, t in made.items()
    }
    pieces = packing.pack_documents(docs).orderBy("sequence_id", "offset").collect()
    filled: Counter = Counter()
    for r in pieces:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        whole = ids[r.doc_id] + (2).to_bytes(4, "little")
        assert r.ids_crc32 == zlib.crc32(whole[4 * r.start : 4 * (r.start + r.length)])
    assert max(filled.values()) <= 1024 and filled.total() == sum(len(x) // 4 + 1 for x in ids.values())
    assert packing.pack_documents(none).count() == 0


def test_packing_plan_uses_every_piece_and_little_room():
    rng = random.Random(5)
    counts = Counter(min(1023, int(rng.expovariate(1 / 300)) + 1) for _ in range(20_000))
    chosen, used = packing.plan(counts), Counter()
    for configuration, times in chosen:
        assert sum(n * c for n, c in configuration.items()) <= 1024
        used.update({n: c * times for n, c in configuration.items()})
    assert used == counts
    assert sum(t for _, t in chosen) <= 1.01 * sum(n * c for n, c in counts.items()) / 1024 + 1


def test_best_fit_gets_a_bounded_rest(monkeypatch):
    rng, given = random.Random(6), []
    best_fit = packing._best_fit
    monkeypatch.setattr(packing, "_best_fit", lambda left: given.append(sum(left.values())) or best_fit(left))
    few = Counter(min(1023, int(rng.expovariate(1 / 300)) + 1) for _ in range(20_000))
    for times in (1, 50, 5000):
        counts = {n: c * times for n, c in few.items()}
        used = sum(t for _, t in packing.plan(counts))
        assert used <= 1.001 * sum(n * c for n, c in counts.items()) / 1024 + 1
    assert max(given) <= 1023 * packing.KEPT_BACK + sum(1024 // n + 1 for n in range(1, 1024))


def test_kinds_of_characters_are_those_of_both_tokenizer_libraries():
    """U+1C89 is a letter only in newer Unicode tables than Python's."""
    kinds = pretokens._kinds()
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, name in ((pretokens._LETTER, r"\p{L}"), (pretokens._NUMBER, r"\p{N}"), (pretokens._SPACE, r"\s")):
        found = tokenizers.pre_tokenizers.Split(tokenizers.Regex(name), "removed", invert=True).pre_tokenize_str(every)
        assert {ord(c) for c, _ in found} == set(np.flatnonzero(kinds == kind).tolist())


def test_ids_are_those_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = ["\u1c89's it\u1c89", "a<|endoftext|>b  \n\n c", " " * 300_000 + "x", "1\u0663 ½ don't WE'LL", "\x00\x85\xa0.", None, ""]
    tokenizer = tokenizers.Tokenizer.from_file(path)
    got = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        raw = np.array(ids, "<u4").tobytes()
        for r in (r for r in got if r.doc_id == i):
            assert r.ids_crc32 == zlib.crc32(raw[4 * r.start : 4 * (r.start + r.length)])
        assert sum(r.length for r in got if r.doc_id == i) == len(ids)


def test_urls(spark):
    urls = [None, "no scheme", "http://WWW.Example.org/es/1?q#f", "x://example.org", "a://b.com/de/x", "a://org/", "a://notexample.org/es/", "a://a-b.org/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.EXAMPLE_RULES, url_rules.RULE_SCHEMA)
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, rules).orderBy("page_id").collect()]
    assert got == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("www.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "", None, "allow"), ("b.com", "/de/x", "com/de/", "block"), ("org", "/", "org/", "allow"),
        ("notexample.org", "/es/", "org/", "allow"), ("a-b.org", "/en/1", "org/", "allow"),
    ]
    assert url_rules.judge(pages, rules.limit(0)).where("rule is null").count() == len(urls)


def test_chats(spark):
    # made-up chats: 2 is the beginning of 1, 3 equals 1, 4 differs in its first turn
    chats = {1: ["hi", "hello", "bye"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["ho", "hello"], None: ["lost"]}
    rows = [(c, n, ("user", "assistant")[n % 2], t) for c, turns in chats.items() for n, t in enumerate(turns)]
    found = chat_format.render(spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: (r.n_turns, r.copies, r.text) for r in found.collect()}
    assert set(got) == {1, 4} and got[1][:2] == (3, 2)
    assert got[4][2] == "<|im_start|>user\nho<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"


def test_toxicity_on_held_out_texts():
    rng = random.Random(9)

    def text(toxic):  # invented: "zorgulent" stands for an insult
        words = _words(rng, 60)
        return " ".join(words[:30] + ["zorgulent"] * toxic + words[30:]), toxic

    model = toxicity.fit([text(k % 5 == 0) for k in range(500)] + [(None, 0)])
    features = toxicity._featurizer(model.ordinary, model.toxic)
    score = {toxic: [sum(a * b for a, b in zip(model.weights, features(text(toxic)[0]), strict=True)) for _ in range(50)] for toxic in (0, 1)}
    assert sum(a > b for a, b in zip(score[1], score[0], strict=True)) >= 47
    assert toxicity.fit([]).weights == ()


def test_toxicity_scores_follow_the_corpus_not_the_sample(spark, monkeypatch):
    # made-up texts of the same few words: nothing tells the classes apart, so every
    # text has a chance of about 0.1
    monkeypatch.setattr(toxicity, "SAMPLE_DOCUMENTS", 40)
    rng = random.Random(4)
    known = _words(rng, 12)
    rows = [(i, " ".join(rng.choices(known, k=60)), int(i % 10 == 0)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = [r.score for r in toxicity.scores(table, toxicity.train(table, table)).collect()]
    assert 0.05 < sum(found) / len(found) < 0.2
