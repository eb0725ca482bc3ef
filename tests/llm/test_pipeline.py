"""The pipeline on small tables that the test writes: what each stage should catch is caught, clean documents stay."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_removes_the_rest(spark, workdir):
    rng = random.Random(8)
    invent = lambda n: " ".join("".join(rng.choice("abcdefghijklmno") for _ in range(rng.randrange(3, 9))) for _ in range(n))
    clean = {i: invent(200) for i in range(20)}
    passage, item = invent(80), invent(20)
    texts = dict(clean) | {
        30: "too short",
        31: "again and " * 100,  # repetitive
        32: clean[3],  # a copy
        33: clean[4] + " one more",  # a near copy
        34: f"{invent(150)} {passage}",
        35: f"{invent(150)} {passage} {invent(100)}",  # a passage that an earlier document has
        36: f"{invent(150)} {item} {invent(150)}",  # a test item
        37: None,
    }
    rows = [(i, t, "en", "src", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, workdir).collect()}
    assert set(got) == set(clean) | {34, 35, 36}
    assert all(got[i].text == t and got[i].restored and got[i].tokens for i, t in clean.items())
    assert got[34].text == texts[34]
    assert got[35].text == texts[35].replace(passage, "") and got[36].text == texts[36].replace(item, "")
