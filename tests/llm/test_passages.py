"""Repeated passages planted in invented texts, against what was planted and a brute-force search."""

import random

import numpy as np
import pytest

from pricewell.llm.passages import align, chain, cut_repeated_passages, repeated_passages


def invented(rng, n):
    return ["".join(rng.choice("abcdefghijklmnopqrstuvwxyzéß") for _ in range(rng.randrange(3, 9))) for _ in range(n)]


def edited(rng, words, edits):
    """Some words replaced, dropped or doubled, none near the ends."""
    words = list(words)
    for at in rng.sample(range(5, len(words) - 5), edits):
        words[at] = rng.choice(["changed", "", f"{words[at]} more"])
    return [w for w in words if w]


def test_planted_passages_are_found_and_nothing_else(spark):
    rng = random.Random(1)
    shared = [invented(rng, n) for n in (51, 60, 200)]
    docs, want = [], {}
    for i in range(60):
        words = invented(rng, rng.randrange(0, 300))
        if i % 3 == 0:
            number = i // 3 % 3
            copy = edited(rng, shared[number], number * 2) if i > 8 else shared[number]
            at = rng.randrange(len(words) + 1)
            words[at:at] = copy
            if i > 8:
                want[i] = (" ".join(copy), 3 * number)
        docs.append((i, " ".join(words), "x"))
    docs += [(100, docs[1][1], "copy"), (101, None, None), (None, docs[0][1], "no id"), (102, "", None), (103, "word " * 3000, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, place string")
    got = {r.doc_id: r for r in repeated_passages(frame).collect()}
    assert set(got) == set(want) | {100}
    texts = {d: t for d, t, _ in docs}
    for i, (copy, source) in want.items():
        found = texts[i].encode()[got[i].start : got[i].end].decode()
        assert found == copy and source in got[i].source_ids and got[i].n_words == len(copy.split())
    cut = {r.doc_id: r.text for r in cut_repeated_passages(frame).collect()}
    assert set(cut) == set(texts) - {100}  # nothing was left of the copy
    assert all(cut[i] == (t.replace(want[i][0], "") if i in want else t) for i, t in texts.items() if i != 100)


def test_chain_has_the_best_score():
    """The Fenwick tree finds the same best chain as trying all predecessors."""
    rng = np.random.default_rng(4)
    for _ in range(50):
        n = int(rng.integers(2, 30))
        x, y = np.sort(rng.choice(200, n, replace=False)), rng.integers(0, 200, n)
        score = []
        for i in range(n):
            before = [score[j] - 0.05 * (x[i] - x[j] + y[i] - y[j]) for j in range(i) if y[j] < y[i]]
            score.append(5 + max([0, *before]))
        paths = chain(x, y)
        gain = lambda p: sum(5 - 0.05 * (x[b] - x[a] + y[b] - y[a]) for a, b in zip(p, p[1:], strict=False)) + 5
        assert max([gain(p) for p in paths], default=5) == pytest.approx(max(score))


def test_loosely_similar_text_does_not_hide_a_passage():
    """60 equal words beside a form whose fields differ, on either side of it or on both."""
    passage = np.arange(60)
    form = lambda seed: np.concatenate([np.r_[1000 + 3 * k : 1003 + 3 * k, seed + 9 * k : seed + 9 * k + 9] for k in range(8)])
    for before, after in ((0, 1), (1, 0), (1, 1)):
        a, b = (np.concatenate([form(s)] * before + [passage] + [form(s + 500) + 5000] * after) for s in (10_000, 20_000))
        start = 96 * before
        for anchor in (start, start + 30):
            ((first, last),) = align(a, b, [(anchor, anchor)])
            assert first <= start and last >= start + 60
            assert np.mean(a[first:last] == b[first:last]) >= 0.8


def test_most_edited_passages_are_found(spark):
    """Passages of 55 to 80 words with 5 to 15 % of the words replaced at random, in texts that share common words."""
    rng = random.Random(12)
    common = invented(rng, 2000)
    usual = lambda n: rng.choices(common, [1 / rank for rank in range(1, 2001)], k=n)  # as frequent as in real text
    cases = [(n, equal) for n, equal in ((55, 0.95), (55, 0.9), (60, 0.85), (80, 0.85)) for _ in range(100)]
    docs = []
    for k, (n, equal) in enumerate(cases):
        passage = usual(n)
        copy = list(passage)
        for at in rng.sample(range(n), round(n * (1 - equal))):
            copy[at] = "".join(invented(rng, 1)) + "0"
        docs += [(i, " ".join(usual(100) + part + usual(100))) for i, part in ((k, passage), (1000 + k, copy))]
    docs += [(2000 + k, " ".join(usual(260))) for k in range(200)]
    rows = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert all(r.source_ids == [r.doc_id - 1000] for r in rows)
    found = {r.doc_id - 1000 for r in rows}
    for case in sorted(set(cases)):
        of_case = [k for k, c in enumerate(cases) if c == case]
        assert len(found.intersection(of_case)) >= 0.9 * len(of_case), case


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(none).collect() == [] and cut_repeated_passages(none).collect() == []
