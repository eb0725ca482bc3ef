"""Decontamination against a brute-force window search."""

import hashlib
import os
import random
import re
import subprocess
import sys

from pyspark import cloudpickle

from pricewell.llm.decontamination import Automaton, contamination_report, decontaminate, mark


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    """Every window of every item compared with every position."""
    have, hit, found = words(text), set(), set()
    for item, body in items:
        item_words = words(body)
        size = min(10, len(item_words))
        for at in range(len(item_words) - size + 1) if size else ():
            for i in range(len(have) - size + 1):
                if have[i : i + size] == item_words[at : at + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(have), len(hit), len(found), digest, bool(hit)


def made_up_tables(seed):
    """Texts over a tiny vocabulary, so that windows overlap, nest and repeat often."""
    rng = random.Random(seed)
    draw = lambda n: " ".join(rng.choice(["a", "B", "é", "1x"]) for _ in range(n))
    items = [(i, draw(rng.choice([0, 1, 4, 9, 10, 11, 14, 25]))) for i in range(25)] + [(3, None), (None, draw(12))]
    items = [(i, t) for i, t in items if t is None or not 0 < len(t.split()) < 4]
    docs = [(i, draw(rng.randrange(60))) for i in range(80)] + [(80, None), (80, ""), (None, items[-1][1] + "!")]
    docs += [(100 + i, f"{draw(3)} {items[i][1]}, {draw(5)}") for i in range(10)]
    return docs, items


def test_report_equals_window_search(spark):
    for seed in range(6):
        docs, items = made_up_tables(seed)
        got = contamination_report(
            spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
        )
        named = [("" if i is None else i, t) for i, t in items]
        want = [(d, *expected(t, named)) for d, t in docs]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_blocks_of_items_give_the_same_result(spark):
    docs, items = made_up_tables(9)
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    one, many = (sorted(map(repr, mark(docs, items, block_words=n).collect())) for n in (10**6, 20))
    assert one == many


def test_spans_leave_the_text_and_covered_documents_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rest = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(1, f"{rest}. {item.upper()}! {rest}", "x"), (2, item, None), (3, None, "z"), (4, rest, "z")],
        "doc_id long, text string, items string",
    )
    got = decontaminate(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, f"{rest}. ! {rest}", "x"), (3, None, "z"), (4, rest, "z")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    assert contamination_report(none, none).collect() == []
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [r.contaminated for r in contamination_report(one, none).collect()] == [False]


def test_automaton_works_where_the_package_is_missing(tmp_path):
    item = b"one two three four five six seven eight nine ten eleven".split()
    (tmp_path / "automaton").write_bytes(cloudpickle.dumps(Automaton([("7", item)])))
    code = """
import importlib.util, pickle, sys
assert importlib.util.find_spec("pricewell") is None
hit, found = pickle.load(open("automaton", "rb")).find(b"x one two three four five six seven eight nine ten y".split())
assert found == {"7"} and hit.tolist() == [False] + [True] * 10 + [False]
"""
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, check=True, env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"})
