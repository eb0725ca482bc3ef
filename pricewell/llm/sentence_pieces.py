"""SentencePiece encoding and decoding by a lattice of vocabulary pieces.

Texts are cut at spaces into words, which no piece crosses, and each task encodes
a distinct word once.  All substrings of a word up to the longest piece are joined
to the piece table by hash; the matches are the edges of the word's lattice.  A
fold over the lattice then merges neighbouring tokens, best-scored edge first, as
byte-pair models are defined.  Characters without a piece become byte tokens.

Decoding concatenates the pieces, and restores every text that does not itself
contain the space symbol.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.llm.text import blocks, mix, utf8
from pricewell.llm.token_counts import tokenizer_path

SPACE = "▁"
#: Distinct words whose tokens a task keeps at hand; beyond it the memory starts anew.
WORDS_AT_HAND = 1_000_000
CHARACTERS_AT_ONCE = 300_000


class Pieces:
    """The piece table of a byte-pair model: hashes to join by, scores, and the bytes of each piece."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        table = SentencePieceProcessor(model_proto=model)
        ids = range(table.vocab_size())
        self.texts = [table.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (table.is_control(i) or table.is_unknown(i) or table.is_byte(i) or table.is_unused(i))]
        self.longest = max(len(self.texts[i]) for i in plain)
        self.bytes = [t.replace(SPACE, " ").encode() for t in self.texts]
        self.byte_ids = np.zeros(256, np.int32)
        for i in ids:
            if table.is_byte(i):
                value = int(self.texts[i][3:5], 16)  # of "<0xNN>"
                self.byte_ids[value], self.bytes[i] = i, bytes([value])
            elif table.is_control(i):
                self.bytes[i] = b""
        hashes = np.array([self._hash(self.texts[i]) for i in plain], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(plain, np.int32)[order]
        self.scores = np.array([table.get_score(i) for i in ids])
        #: Pieces that share a score (runs of spaces) merge one at a time from the left.
        values, counts = np.unique(self.scores[plain], return_counts=True)
        self.shared = np.isin(self.scores, values[counts > 1])
        # Long runs of spaces fill whole pieces from the left, so these can be cut off beforehand.
        fill = max(len(self.texts[i]) for i in plain if not self.texts[i].strip(SPACE))
        self.pattern = re.compile(f"{SPACE}{{{fill}}}(?={SPACE}{{{fill}}})|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for c in text:
            value = (value * 0x9E3779B97F4A7C15 + ord(c) + 1) % 2**64
        return int(mix(np.array([value], np.uint64))[0])

    def lattice(self, codes: np.ndarray, room: np.ndarray) -> np.ndarray:
        """edge[n - 1, p]: the piece that spells the n characters from p on, or -1; ``room`` characters are left in p's word."""
        edges = np.full((self.longest, len(codes)), -1, np.int32)
        value = np.zeros(len(codes), np.uint64)
        at = np.arange(len(codes))
        for n in range(1, self.longest + 1):
            inside = room[at] >= n
            at, value = at[inside], value[inside]
            value = value * np.uint64(0x9E3779B97F4A7C15) + codes[at + n - 1] + np.uint64(1)
            key = mix(value)
            place = np.minimum(np.searchsorted(self.hashes, key), len(self.hashes) - 1)
            edges[n - 1, at] = np.where(self.hashes[place] == key, self.ids[place], -1)
        return edges

    def fold(self, edges: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge single characters along the edges; (start, length) of the final tokens, in order."""
        start, size = np.arange(len(word)), np.ones(len(word), np.int64)
        done = []
        while len(start):
            owner = word[start]
            joined = size[:-1] + size[1:]
            fits = (owner[:-1] == owner[1:]) & (joined <= self.longest)
            edge = np.full(len(start), -1)
            edge[:-1][fits] = edges[joined[fits] - 1, start[:-1][fits]]
            score = np.where(edge >= 0, self.scores[edge], -np.inf)
            firsts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lengths = np.diff(np.concatenate((firsts, [len(start)])))
            best = np.repeat(np.maximum.reduceat(score, firsts), lengths)
            open_ = best > -np.inf
            done.append((start[~open_], size[~open_]))
            chosen = np.flatnonzero(open_ & (score == best))
            # Of equal merges in a row every other one goes ahead; of pieces with a common score only a word's first.
            run = np.concatenate(([0], np.cumsum(np.diff(chosen) != 1))) if len(chosen) else chosen
            place = np.arange(len(chosen)) - np.searchsorted(run, run)
            first = np.concatenate(([True], np.diff(owner[chosen]) != 0)) if len(chosen) else chosen.astype(bool)
            chosen = chosen[np.where(self.shared[edge[chosen]], first, place % 2 == 0)]
            size[chosen] += size[chosen + 1]
            open_[chosen + 1] = False
            start, size = start[open_], size[open_]
        start, size = (np.concatenate([d[i] for d in done] or [np.zeros(0, np.int64)]) for i in (0, 1))
        order = np.argsort(start)
        return start[order], size[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in one array, and the number of tokens of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        word = np.repeat(np.arange(len(words)), lengths)
        edges = self.lattice(codes, np.cumsum(lengths)[word] - np.arange(len(codes)))
        start, size = self.fold(edges, word)
        tokens = edges[size - 1, start]
        spelled = [self.byte_ids[list(chr(c).encode())].tolist() for c in codes[start[tokens < 0]].tolist()]
        copies = np.ones(len(tokens), np.int64)
        copies[tokens < 0] = [len(s) for s in spelled]
        owner = np.repeat(word[start], copies)
        out = np.repeat(tokens, copies)
        out[out < 0] = [b for s in spelled for b in s]
        return out, np.bincount(owner, minlength=len(words))

    def decode(self, ids: list[int]) -> str:
        """The text of a token sequence, without the space that encoding puts first."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")[1:]


class Encoder:
    """Encodes texts, remembering the tokens of the words met so far."""

    def __init__(self, pieces: Pieces, at_hand: int = WORDS_AT_HAND):
        self.pieces, self.at_hand = pieces, at_hand
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in one array, and where each text's tokens start."""
        cut = [self.pieces.pattern.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > self.at_hand:
            self._forget()
        new = list({w for words in cut for w in words if w not in self.known})
        tokens, first, at = [self.tokens], [self.first], 0
        total = len(self.tokens)
        while at < len(new):
            upto, room = at, CHARACTERS_AT_ONCE
            while upto < len(new) and room > 0:
                room -= len(new[upto])
                upto += 1
            found, counts = self.pieces.encode_words(new[at:upto])
            tokens.append(found)
            first.append(total + np.cumsum(counts))
            total, at = total + len(found), upto
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.tokens, self.first = np.concatenate(tokens), np.concatenate(first)
        sizes = [len(words) for words in cut]
        index = np.fromiter((self.known[w] for words in cut for w in words), np.int64, sum(sizes))
        begin = self.first[index]
        counts = self.first[index + 1] - begin
        ends = np.concatenate(([0], np.cumsum(counts)))
        places = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], counts)
        return self.tokens[places], ends[np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))]


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """Add ``tokens``, the piece ids of ``text``, and ``restored``, whether decoding them gives the text back.

    A null text has null tokens, an empty one none.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())
    columns = [c for c in docs.columns if c not in ("tokens", "restored")]
    added = [T.StructField("tokens", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())]

    def run(batches):
        encoder = Encoder(Pieces(shared.value))
        for batch in blocks(batches):
            texts = [t.decode() for t in utf8(batch.column("text"))]
            ids, starts = encoder.encode(texts)
            parts = zip(texts, starts[:-1].tolist(), starts[1:].tolist(), strict=True)
            restored = [encoder.pieces.decode(ids[a:b].tolist()) == t for t, a, b in parts]
            missing = batch.column("text").is_null()
            tokens = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()), mask=missing)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), tokens, pa.array(restored)], names=[*columns, "tokens", "restored"])

    return docs.select(*columns).mapInArrow(run, T.StructType([*docs.select(*columns).schema.fields, *added]))


def decode_tokens(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text of ``tokens``; null where they are."""
    shared = encoded.sparkSession.sparkContext.broadcast(Path(model).read_bytes())
    columns = [c for c in encoded.columns if c != "decoded"]

    def run(batches):
        pieces = Pieces(shared.value)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(ids) for ids in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string())], names=[*columns, "decoded"])

    schema = T.StructType([*encoded.select(*columns).schema.fields, T.StructField("decoded", T.StringType())])
    return encoded.select(*columns).mapInArrow(run, schema)


def sentence_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, tokenizer_path()).select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", "restored")
