"""The perplexity classifier on invented text: held-out sentences of the trusted language pass, shuffled letters do not."""

import math
import random
from collections import Counter

import numpy as np

from pricewell.llm.perplexity import CLASSES, ToxicWords, classify, pairs_to_score, word_pairs


def test_gibberish_is_told_from_held_out_text(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
    follows = {w: rng.sample(vocabulary, 4) for w in vocabulary}

    def sentence(n):
        words = [rng.choice(vocabulary)]
        while len(words) < n:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    docs = [(i, sentence(80), "en") for i in range(300)]
    docs += [(i, " ".join(rng.choices(vocabulary, k=80)), "en") for i in range(300, 340)]  # the right words in no order
    docs += [(400, None, "en"), (401, "", None), (402, "other words", "xx"), (None, docs[0][1], "en")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, pair string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)] + [(5, 1, 0), (310, 0, 0), (None, 1, None)], "doc_id long, quality int, toxic int")
    rows = classify(frame, labels).collect()
    assert len(rows) == len(docs)
    got = {r.doc_id: r.kept for r in rows}
    assert sum(got[i] for i in range(150, 300)) >= 140 and not any(got[i] for i in range(300, 340))
    assert not got[400] and not got[401] and got[402] and got[None]
    assert classify(frame.limit(0), labels.limit(0)).collect() == []


def test_fluent_toxic_text_is_rejected(spark):
    """Made-up texts: all hold a few rare words, and in the toxic ones these are always the same insults."""
    rng = random.Random(8)
    invent = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    vocabulary, insults = [invent() for _ in range(60)], [invent() for _ in range(4)]

    def text(toxic):
        words = rng.choices(vocabulary, k=80)
        for at in rng.sample(range(80), 3):
            words[at] = rng.choice(insults) if toxic else invent()
        return " ".join(words)

    frame = spark.createDataFrame([(i, text(i % 4 == 0), "en") for i in range(800)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in classify(frame, labels).where("kept").collect()}
    for held_out in (range(400), range(400, 800)):  # labelled texts are measured without their own counts
        assert sum(i in kept for i in held_out if i % 4 == 0) <= 5
        assert sum(i in kept for i in held_out if i % 4) >= 280


def test_perplexity_equals_counting_by_hand(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("a b c d e f g h".split(), weights=range(1, 9), k=rng.randrange(1, 40))) for _ in range(600)]
    frame = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(3)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 600, 2)], "doc_id long, quality int, toxic int")
    pairs = []
    for text in texts:
        _, before, word = word_pairs([text.encode()])
        pairs.append(Counter(zip(before.tolist(), word.tolist(), strict=True)))
    counts = sum(pairs[::2], Counter())
    n = [max(1, sum(c == k for c in counts.values())) for k in (1, 2, 3, 4)]
    discount = [0] + [max(0.1, k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1]) for k in (1, 2, 3)]

    def perplexity(i):
        total = 0
        for (v, w), times in pairs[i].items():
            own = 0 if i % 2 else times
            c = counts[v, w] - own
            ends = sum(b == w for _, b in counts) - (own > 0 and c == 0)
            base = (ends + 1) / (len(counts) + CLASSES)
            after = [x for (a, _), x in counts.items() if a == v]
            seen = max(1, sum(after) - own)
            total += times * math.log((c - discount[min(c, 3)] + min(seen, sum(discount[min(x, 3)] for x in after)) * base) / seen)
        return math.exp(-total / sum(pairs[i].values()))

    got = {r.doc_id: r for r in classify(frame.checkpoint(), labels).collect()}
    assert len(got) == 600
    for i, text in enumerate(texts):
        assert got[i].n_words == len(text.split()) and math.isclose(got[i].perplexity, perplexity(i), rel_tol=1e-9)


def test_pairs_of_many_documents_share_a_row(spark):
    """Rows with few pairs would take more space than the pairs themselves."""
    docs = spark.range(0, 1500, 1, 1).selectExpr("id AS doc_id", "'en' AS lang", "concat_ws(' ', id, id % 7, id % 11, id % 5) AS text")
    packed = pairs_to_score(docs, ToxicWords(np.ones(CLASSES), np.ones(CLASSES))).where("pairs IS NOT NULL").checkpoint()
    assert packed.selectExpr("sum(length(pairs))").first()[0] == 4 * 4 * 1500
    assert packed.count() == packed.select("shard").distinct().count()
