"""Token counts against the unigram model of the tokenizers library."""

import os
import random
import tracemalloc

import pytest
from tokenizers import Tokenizer, models

from eodlake.llm.token_counts import SPACE, Counter, count_tokens, read_vocabulary


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_counts_equal_the_library(spark):
    vocabulary, rng = read_vocabulary(), random.Random(1)
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    texts = [None, "", " ", "  two  spaces ", "a\nb\t", "中文 🙂 é", "x" * 3000, "<0x41> <s>", "͸͸ a"]
    texts += ["".join(rng.choices(["th", "e", "ing", " ", "s", "tion", "ü", "\n", "ß", ".", "中"], k=rng.randrange(1, 90))) for _ in range(400)]
    frame = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: r.n_tokens for r in count_tokens(frame, vocabulary).collect()}
    for k, text in enumerate(texts):
        assert found[k] == (len(library.encode(SPACE + text.replace(" ", SPACE)).ids) if text else 0), text
    assert count_tokens(frame.limit(0), vocabulary).count() == 0


def test_ties_take_the_longest_last_piece():
    pieces = [("a", -5), ("b", -5), ("c", -5), ("ab", -7), ("bc", -7), ("abc", -12), ("x", -90)]
    library = Tokenizer(models.Unigram(pieces, unk_id=6, byte_fallback=False))
    counter = Counter(pieces)
    for text in ("abc", "abcabc", "aabbcc", "bcab"):
        assert counter[text] == len(library.encode(text).ids)


def test_long_texts_without_spaces_take_little_memory():
    counter = Counter([("a", -3), ("ab", -4), ("ba", -4), ("aab", -5)])
    text = "aabab" * 100_000
    tracemalloc.start()
    counted = counter.count(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The space mark has no piece and counts as its three bytes.
    assert counted == 3 + 2 * 100_000 and peak < 10 * len(text) and not any(len(word) > 50 for word in counter)
