"""Encodings against the tokenizers library, which reads the same file."""

import os
import random

import pyarrow as pa
import pytest
import tokenizers

from eodlake.llm import bpe
from eodlake.llm.bpe import Encoder, decode_ids, encode_texts, read_tokenizer
from eodlake.llm.words import SLICE_BYTES, slices

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def made_up_texts():
    rng = random.Random(2)
    letters = list("abcdeghinorstu    ") + ["'ll", "'s", "é", "ß", "中", "\n", "\t", "  ", "7", "12", ".", "!!", "🙂", "\u0301", "\x1c", "\x85", "\u00a0", "ing", "<|endoftext|>"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 200))) for _ in range(400)]
    every = "".join(chr(c) for c in [*range(1, 0x3000), *range(0xE000, 0xE100), *range(0x1F000, 0x1F700)])
    return texts + [None, "", " ", "a" * 3000, "ab" * 1500, every, " x ".join(every)]


def test_ids_and_round_trip(spark):
    definition, texts = read_tokenizer(), made_up_texts()
    library = tokenizers.Tokenizer.from_str(definition)
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = decode_ids(encode_texts(frame, definition), definition).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (row.text or "")
    assert encode_texts(frame.limit(0), definition).count() == 0


def test_every_token_encodes_as_the_library_does():
    definition = read_tokenizer()
    encoder, library = Encoder(definition), tokenizers.Tokenizer.from_str(definition)
    texts = [t for t in (token.encode("latin-1").decode("utf-8", "ignore") for token in encoder.ids) if t]
    for text, own in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert list(encoder.encode(text)) == own.ids


def test_what_an_encoder_remembers_is_bounded(monkeypatch):
    """Rare pieces go, frequent ones stay, and encodings are the same after pieces were forgotten."""
    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    definition = read_tokenizer()
    encoder, library = Encoder(definition), tokenizers.Tokenizer.from_str(definition)
    made, merged = [], encoder.merged
    monkeypatch.setattr(encoder, "merged", lambda piece: made.append(piece) or merged(piece))
    for k in range(500):
        text = f"common word{chr(97 + k % 26)}{chr(97 + k // 26)} {k}"
        assert list(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids
        assert len(encoder) + len(encoder.aside) <= 100
    assert made.count("common") == 1


def test_token_ids_are_handled_in_slices():
    ids = pa.array([[1] * (SLICE_BYTES // 2)] * 7 + [None, []], pa.list_(pa.int32()))
    parts = list(slices([pa.record_batch([ids], ["ids"])], "ids"))
    assert len(parts) >= 4
    assert pa.concat_arrays([part["ids"] for part in parts]).equals(ids)
