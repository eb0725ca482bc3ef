"""Quality rules against counts by definition, and lines that recur across a host."""

import random
import re
from collections import Counter

from pricewell.llm.quality_rules import apply_quality_rules, quality_verdicts


def by_definition(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_their_definition(spark):
    rng = random.Random(7)
    draw = lambda: "".join(rng.choice(["a", "b", "c#", "é ", " ", " ", "\n", "\t", "|", "\x0b"]) for _ in range(rng.randrange(400)))
    texts = [None, "", " \n ", "one", "a b a b a b", "x " * 20_000, *(draw() for _ in range(150))]
    docs = spark.createDataFrame([(i, t, None, i) for i, t in enumerate(texts)], "doc_id long, text string, source string, host long")
    got = {r.doc_id: tuple(r)[1:7] for r in quality_verdicts(docs).collect()}
    assert got == {i: by_definition(t) for i, t in enumerate(texts)}
    assert quality_verdicts(docs.limit(0)).collect() == []


def test_frequent_lines_go_and_copies_stay(spark):
    rng = random.Random(9)
    invent = lambda n: " ".join("".join(rng.choice("abcdefghijk") for _ in range(6)) for _ in range(n))
    banner, page = invent(60), f"{invent(60)}\n{invent(60)}"
    rows = [(i, f"{banner}\n{invent(90)}", "a") for i in range(30)]  # a banner on every page
    rows += [(100 + i, f" {banner.upper()}\n{invent(20)}", "a") for i in range(5)]  # little besides the banner
    rows += [(200 + i, page, "b") for i in range(30)] + [(300 + i, invent(80), "b") for i in range(30)]  # one page copied
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in apply_quality_rules(docs).collect()}
    assert set(texts) == {i for i, *_ in rows} - set(range(100, 105))
    assert all(texts[i] == (t.split("\n")[1] if i < 30 else t) for i, t, _ in rows if i in texts)


def made_up_words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijk") for _ in range(6)) for _ in range(n))


def test_pages_that_are_mostly_banner_go(spark):
    rng = random.Random(10)
    rows = []
    for host in range(30):
        banner = "\n".join(made_up_words(rng, 67) for _ in range(3))  # 77 % of each page
        rows += [(host * 100 + i, f"{banner}\n{made_up_words(rng, 60)}", f"h{host}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [r for r in quality_verdicts(docs).collect() if r.kept] == []


def test_a_footer_goes_however_large_the_host(spark):
    rng = random.Random(11)
    footer = made_up_words(rng, 12)
    rows = [(i, made_up_words(rng, 60) + (f"\n{footer}" if i < 40 else ""), "a") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = apply_quality_rules(docs).collect()
    assert len(kept) == 1000 and not any(footer in r.text for r in kept)


def test_near_copies_keep_their_lines(spark):
    rng = random.Random(12)
    page = [made_up_words(rng, 40) for _ in range(6)]
    rows = []
    for i in range(300):
        words = "\n".join(page).split(" ")
        words[rng.randrange(len(words))] = "other"  # one word differs
        rows.append((i, " ".join(words), "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert apply_quality_rules(docs).count() == 300


def test_a_good_row_stays_beside_a_bad_one_of_the_same_id(spark):
    good = made_up_words(random.Random(13), 80)
    docs = spark.createDataFrame([(1, good, None), (1, "short", None)], "doc_id long, text string, source string")
    assert [r.text for r in apply_quality_rules(docs).collect()] == [good]
