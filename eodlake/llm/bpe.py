"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.words import slices
from eodlake.sources.tables import read_table

# How byte-level tokenizers cut a text before merging: contractions, letters, digits, other signs, white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Encodings of pieces that a worker has at hand. When there are more, they are set aside, and only those
# that are asked for again before the next time stay: texts have many pieces that never come back.
REMEMBERED = 100_000

# Pairs of tokens of which a worker remembers whether they fit; beyond this it starts afresh.
REMEMBERED_PAIRS = 500_000


def byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write bytes: printable ones stand for themselves, others follow from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder(dict):
    """Encodings of pieces of text, each computed when it is first asked for.

    Tokens are kept as Latin-1 strings, a character for each byte.
    """

    def __init__(self, definition: str):
        super().__init__()
        parsed, letters = json.loads(definition), byte_letters()
        as_bytes = lambda token: "".join(chr(letters[c]) for c in token)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in parsed["model"]["vocab"].items() if t not in self.special}
        merges = (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])
        self.pairs = {(self.ids[as_bytes(a)], self.ids[as_bytes(b)]): rank for rank, (a, b) in enumerate(merges)}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.made = {i: (-1, i, i) for t, i in self.ids.items() if len(t) == 1}
        for (a, b), rank in self.pairs.items():
            if a in self.made and b in self.made and self.apart(a, b, rank):
                self.made[self.ids[self.tokens[a] + self.tokens[b]]] = rank, a, b
        if any(self.made[part][0] > rank for pair, rank in self.pairs.items() for part in pair if part in self.made):
            raise ValueError("A merge comes before one that makes its parts")
        self.compatible: dict[int, bool] = {}
        self.aside: dict[str, tuple[int, ...]] = {}
        self.size, self.shorter = {}, {}
        self.matches = ahocorasick.Automaton()
        for i in self.made:
            token = self.tokens[i]
            prefixes = (self.ids.get(token[:k]) for k in range(len(token) - 1, 0, -1))
            self.size[i], self.shorter[i] = len(token), next((prefix for prefix in prefixes if prefix in self.made), None)
            self.matches.add_word(token, (len(token), i))
        self.matches.make_automaton()
        self.split_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def apart(self, left: int, right: int, before: int) -> bool:
        """Whether none of the merges of a rank less than ``before`` joins two tokens side by side, or parts of both.

        The merges that made the tokens (``made`` has the last one of each, with its parts) are
        undone from the latest back. The parts that meet at the border then were joined if
        their own merge comes first; of equal merges, the first in the text does.
        """
        while self.pairs.get((left, right), before) >= before:
            (first, _, tail), (second, head, _) = self.made[left], self.made[right]
            if first == second == -1:
                return True
            if first > second:
                left, before = tail, first
            else:
                right, before = head, second + 1
        return False

    def fits(self, left: int, right: int) -> bool:
        """Whether all merges would leave two tokens side by side as they are."""
        pair = left << 32 | right
        if pair not in self.compatible:
            if len(self.compatible) >= REMEMBERED_PAIRS:
                self.compatible.clear()
            self.compatible[pair] = self.apart(left, right, len(self.pairs))
        return self.compatible[pair]

    def __missing__(self, piece: str) -> tuple[int, ...]:
        """The encoding of a piece that isn't at hand: as it was set aside, else made now."""
        found = self.aside.get(piece)
        if found is None:
            found = self.merged(piece)
        if len(self) >= REMEMBERED:
            self.aside = dict(self)
            self.clear()
        self[piece] = found
        return found

    def merged(self, piece: str) -> tuple[int, ...]:
        """Encode a piece: take the longest token that fits the one before, else a shorter one, else step back.

        Tokens that fit pairwise are the exact encoding, and each place has one encoding of
        what comes before it, so a place that led nowhere is never tried again.
        """
        data = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        longest: list[int | None] = [None] * (len(data) + 1)
        for end, (length, token) in self.matches.iter(data):
            longest[end + 1 - length] = token
        tokens, place, dead, token = [], 0, set(), longest[0]
        while place < len(data):
            while token is not None and (place + self.size[token] in dead or tokens and not self.fits(tokens[-1], token)):
                token = self.shorter[token]
            if token is None:
                dead.add(place)
                place -= self.size[tokens[-1]]
                token = self.shorter[tokens.pop()]
            else:
                tokens.append(token)
                place += self.size[token]
                token = longest[place]
        return tuple(tokens)

    def encode(self, text: str) -> Iterator[int]:
        """Token ids of a whole text; strings of special tokens become those tokens."""
        place = 0
        for match in self.split_special.finditer(text) if self.split_special else ():
            yield from chain.from_iterable(map(self.__getitem__, PIECES.findall(text, place, match.start())))
            yield self.special[match[0]]
            place = match.end()
        yield from chain.from_iterable(map(self.__getitem__, PIECES.findall(text[place:] if place else text)))

    def offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' bytes in a row, and where the token of each id begins and ends."""
        tokens = {i: t.encode("latin-1") for i, t in self.tokens.items()} | {i: t.encode() for t, i in self.special.items()}
        row = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        return np.frombuffer(b"".join(row), np.uint8), np.cumsum([0, *map(len, row)])


def _encoder(broadcast) -> Encoder:
    """One encoder for each worker process, which keeps what it has learnt from earlier tasks."""
    if _encoders.get("of") != broadcast.value:
        _encoders.update({"of": broadcast.value, "encoder": Encoder(broadcast.value)})
    return _encoders["encoder"]


_encoders: dict = {}


def encode_texts(docs: DataFrame, tokenizer: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """The rows of ``docs`` with the token ids of their texts in ``ids_column``.

    ``tokenizer`` is the content of a byte-level BPE definition in JSON. A null text is
    encoded as an empty one, which has no tokens. An equally named column is replaced.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)
    docs = docs.drop(ids_column)
    schema = docs.withColumn(ids_column, F.array().cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(broadcast)
        for batch in slices(batches, text_column):
            ids = [np.fromiter(encoder.encode(text or ""), np.int32) for text in batch[text_column].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, np.concatenate(ids))], [*batch.schema.names, ids_column])

    return docs.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, tokenizer: str, ids_column: str = "ids", decoded_column: str = "decoded") -> DataFrame:
    """The rows of ``encoded`` with the texts of their token ids in ``decoded_column``.

    Special tokens are written out; bytes that aren't valid UTF-8 become replacement characters.
    """
    broadcast = encoded.sparkSession.sparkContext.broadcast(Encoder(tokenizer).offsets())
    encoded = encoded.drop(decoded_column)
    schema = encoded.withColumn(decoded_column, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, begin = broadcast.value
        for batch in slices(batches, ids_column):
            texts = []
            for ids in batch[ids_column]:
                ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                length = begin[ids + 1] - begin[ids]
                place = np.repeat(begin[ids] - np.cumsum(length) + length, length) + np.arange(length.sum())
                texts.append(data[place].tobytes().decode("utf-8", "replace"))
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, decoded_column])

    return encoded.mapInArrow(run, schema)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file, read once where the job starts; TOKENIZER_DIR names the usual folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of the token ids and of the decoded text."""
    tokenizer = read_tokenizer()
    found = decode_ids(encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer).drop("text"), tokenizer)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
