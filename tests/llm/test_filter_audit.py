"""The filter audit against running all 120 orders over made-up documents, one by one."""

import random
import re
from itertools import permutations

from pricewell.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, source string, mask string, n long"


def fails(row, rows):
    doc, text = row[0], row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = doc is not None and any(r[0] is not None and r[0] < doc and (r[1] or "") == text for r in rows)
    tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), copy]
    return {f for f, failed in zip("ABCDE", tests, strict=True) if failed}


def by_running(rows, labels):
    out = {}
    masks = [fails(r, rows) for r in rows]
    for part in {r[2] or "" for r in rows}:
        mine = [(m, labels.get(r[0], (0, 0))) for r, m in zip(rows, masks, strict=True) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[0]]
                left = [x for x in left if f not in x[0]]
                failing = sum(f in m for m, _ in mine)
                marks = [sum(x[1][k] == 1 for x in gone) for k in (0, 1)]
                out[part, order, step] = [len(left), len(gone), failing - len(gone), sum(m == {f} for m, _ in mine), *marks]
        for f in "ABCDE":
            total = sum(v[1] for (p, order, step), v in out.items() if p == part and order[step - 1] == f)
            for (p, order, step), v in out.items():
                if p == part and order[step - 1] == f:
                    v.append(total)
    return {k: tuple(v) for k, v in out.items()}


def test_audit_equals_running_every_order(spark):
    rng = random.Random(11)
    long = lambda n, pool: " ".join(rng.choice(pool) for _ in range(n))
    pool = [f"w{i}" for i in range(900)]
    texts = [None, "", "short", "ALL CAPS", "\x0b\t 5 % |"]
    texts += [long(rng.choice([150, 199, 200, 260]), rng.choice([pool, pool[:60]])) + rng.choice(["", " #", " " + "X" * 40]) for _ in range(25)]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(70)]
    rows += [(7, rows[7][1], rows[7][2]), (None, texts[7], "a"), (None, texts[7], "a")]  # repeated ids, and none
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 70, 2)}
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, marks).collect()}
    assert got == by_running(rows, labels)
    assert audit_filters(docs.limit(0), marks).collect() == []
