"""Piece encoding and token counts against the tokenizer libraries, and exact round trips."""

import os
import random

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricewell.llm.sentence_pieces import Encoder, Pieces, decode_tokens, encode_texts
from pricewell.llm.token_counts import count_tokens, tokenizer_path

TEXTS = [
    None, "", " ", "a", "  two  spaces ", "line\nbreak\n\n  x\t", "<s> </s> <unk> <0x41>", "ﬁ é ß 梦 🙂 \u0000", " " * 100 + "end", " " * 47,
    "a" * 3000, "ab" * 999, "Hello world, hello WORLD.", "\n \n" * 9,
]


def made_up_texts():
    """Random strings of letters, marks, spaces and rare characters."""
    rng = random.Random(2)
    letters = "eeeettaaoinshrdlu  ,.\n'éü梦🙂0123  THE"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(300))) for _ in range(300)] + [
        " ".join(rng.choice(["the", "of", "tion", "ing", "", "  ", "and\n", "nthe"]) * rng.randrange(4) for _ in range(80)) for _ in range(200)
    ]


def test_tokens_equal_the_library():
    model = open(tokenizer_path(), "rb").read()
    library, texts = SentencePieceProcessor(model_proto=model), [t or "" for t in TEXTS] + made_up_texts()
    encoder = Encoder(Pieces(model), at_hand=500)
    for at in range(0, len(texts), 40):
        ids, starts = encoder.encode(texts[at : at + 40])
        for i, text in enumerate(texts[at : at + 40]):
            assert ids[starts[i] : starts[i + 1]].tolist() == library.encode(text), text


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "mine", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded string, restored long")
    encoded = encode_texts(docs, tokenizer_path())
    assert all(r.restored for r in encoded.collect())
    assert {r.doc_id: r.decoded for r in decode_tokens(encoded, tokenizer_path()).collect()} == dict(enumerate(TEXTS))
    assert encode_texts(docs.limit(0), tokenizer_path()).collect() == []


def test_counts_equal_the_libraries_and_the_cache_fills_once(spark, workdir):
    rows = [*enumerate(TEXTS), (3, "a"), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cache = os.path.join(workdir, "cache")
    pieces = SentencePieceProcessor(model_file=tokenizer_path())
    words = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    counts = {
        tokenizer_path(): lambda t: len(pieces.encode(t)),
        tokenizer_path("byte_bpe_50k.json"): lambda t: len(words.encode(t, add_special_tokens=False)),
    }
    for runs, (path, count) in enumerate(counts.items(), 1):
        want = sorted(((i, len((t or "").encode()), count(t or ""), count(t or "") > 100) for i, t in rows), key=repr)
        for _ in range(2):  # the second run adds nothing
            assert sorted(map(tuple, count_tokens(docs, cache, path, limit=100).collect()), key=repr) == want
            assert spark.read.parquet(cache).count() == runs * len(set(t or "" for t in TEXTS))
    assert count_tokens(docs.limit(0), cache, tokenizer_path()).collect() == []
