"""Every text operator on made-up odd rows: nulls in all columns, empty and long texts, copies, clashing extra columns, and no rows."""

import pytest
from pyspark.sql import functions as F

from pricewell.llm.chat import format_conversations, read_back
from pricewell.llm.decontamination import contamination_report, decontaminate
from pricewell.llm.passages import cut_repeated_passages, repeated_passages
from pricewell.llm.perplexity import classify
from pricewell.llm.quality_rules import apply_quality_rules, quality_verdicts
from pricewell.llm.sentence_pieces import decode_tokens, encode_texts
from pricewell.llm.sharding import shard_documents
from pricewell.llm.simhash import drop_near_duplicates, near_duplicates
from pricewell.llm.token_counts import count_tokens, tokenizer_path
from pricewell.llm.warc import archive_pages, read_packages

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i}" for i in range(30_000))
ROWS = [
    (1, LONG, "en", "a", 9),
    (1, LONG, "en", "a", 9),
    (2, None, "en", "a", None),
    (3, "", None, None, 0),
    (None, "some words that have no id", "en", None, 1),
    (None, None, None, None, None),
    (4, " \n\t \n", "en", "a", 5),
    (5, "\u0000 \U0001f600 é <|im_end|>", "en", "a", 5),
]
# Names that the operators might use for columns of their own.
EXTRA = """shard row pairs block sums slot size law key hash fingerprint component_id component signature member members value values
kept n_words n_hit n_items tokens restored pieces line lines host position place word words start end first last count bytes n_bytes
n_tokens digest payload cache model threshold perplexity trusted quality toxic item_id spans a b x y id part copies src dst label links
_keys _of _rejected _id _spans _n_hit _items _clean_text _n_words _place _group _offset _rows _apart _passage clean_text whole sketch chars
lost base_failed frequent lost_chars word_chars text_crc32 grown_shard normalised content tree region rack doc seed chain passages hits n rank total""".split()
WIDE = DOCUMENTS + "".join(f", {name} string" for name in EXTRA)


def table(spark, rows, wide):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    return docs.select("*", *[F.lit("kept as it is").alias(name) for name in EXTRA]) if wide else docs


def benchmark(spark):
    return spark.createDataFrame([(1, " ".join(LONG.split()[100:120])), (2, None), (None, "a b"), (3, "")], "item_id long, text string")


STAGES = {
    "quality rules": lambda docs, spark: apply_quality_rules(docs),
    "near duplicates": lambda docs, spark: drop_near_duplicates(docs),
    "repeated passages": lambda docs, spark: cut_repeated_passages(docs),
    "decontamination": lambda docs, spark: decontaminate(docs, benchmark(spark)),
}
REPORTS = {
    "sharding": lambda docs, spark, folder: shard_documents(docs),
    "quality rules": lambda docs, spark, folder: quality_verdicts(docs),
    "near duplicates": lambda docs, spark, folder: near_duplicates(docs),
    "decontamination": lambda docs, spark, folder: contamination_report(docs, benchmark(spark)),
    "perplexity": lambda docs, spark, folder: classify(docs, spark.createDataFrame([(1, 1, None), (None, 1, 0), (4, None, 0)], "doc_id long, quality int, toxic int")),
    "token counts": lambda docs, spark, folder: count_tokens(docs, f"{folder}/cache", tokenizer_path()),
    "pieces": lambda docs, spark, folder: decode_tokens(encode_texts(docs, tokenizer_path()), tokenizer_path()),
}


@pytest.mark.parametrize("wide", [False, True])
@pytest.mark.parametrize("name", STAGES)
def test_stages_keep_the_columns(spark, name, wide):
    docs = table(spark, ROWS, wide)
    kept = STAGES[name](docs, spark)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert any(row.text and row.text.startswith("word0 word1 ") for row in rows)
    assert not wide or all(row[name] == "kept as it is" for row in rows for name in EXTRA)
    assert STAGES[name](table(spark, [], wide), spark).count() == 0


@pytest.mark.parametrize("wide", [False, True])
@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_a_row_for_each_document(spark, workdir, name, wide):
    assert len(REPORTS[name](table(spark, ROWS, wide), spark, workdir).collect()) == len(ROWS)
    assert REPORTS[name](table(spark, [], wide), spark, workdir + "/none").count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_passages(spark, wide):
    repeated_passages(table(spark, ROWS, wide)).collect()
    assert repeated_passages(table(spark, [], wide)).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_pages(spark, workdir, wide):
    extra = [F.lit("x").alias(name) for name in EXTRA] if wide else []
    pages = spark.createDataFrame([(1, None, LONG), (2, "u", LONG), (3, "u", None), (None, None, None), (4, "u\r\nv", "")], "page_id long, url string, html string")
    got = read_packages(archive_pages(pages.select("*", *extra), f"{workdir}/full")).collect()
    assert sorted((str(r.page_id), r.record_type) for r in got) == [("1", "revisit"), ("2", "response"), ("3", "response"), ("4", "response"), ("None", "response")]
    assert read_packages(archive_pages(pages.select("*", *extra).limit(0), f"{workdir}/none")).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_turns(spark, wide):
    extra = [F.lit("x").alias(name) for name in EXTRA] if wide else []
    turns = spark.createDataFrame([(1, 0, "user", None), (1, 1, None, "x"), (1, None, "assistant", ""), (None, 0, "user", LONG), (2, 0, "user", "a"), (2, 0, "user", "a")], "conv_id long, turn int, role string, text string")
    assert read_back(format_conversations(turns.select("*", *extra))).count() == 3
    assert read_back(format_conversations(turns.select("*", *extra).limit(0))).count() == 0
