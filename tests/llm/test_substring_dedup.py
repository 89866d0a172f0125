"""Removed passages against a dictionary of all windows."""

import hashlib
import random
import re

import numpy as np

from eodlake.llm.substring_dedup import remove_repeats, window_symbols
from eodlake.llm.words import split_words

SCHEMA = "doc_id long, text string, starts string, n_words string"


def brute_force(rows, size):
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in rows}
    seen, kept = set(), {}
    for doc in sorted(words):
        gone = set()
        for k in range(len(words[doc]) - size + 1):
            window = tuple(words[doc][k : k + size])
            if window in seen:
                gone.update(range(k, k + size))
            seen.add(window)
        kept[doc] = (len(words[doc]), len(gone), [w for k, w in enumerate(words[doc]) if k not in gone])
    return kept


def made_up_corpus():
    """Random texts that share passages of 15 to 60 words, with runs, copies and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)] + ["É", "a" * 300]
    passages = [rng.choices(vocabulary, k=rng.choice([15, 20, 21, 35, 60])) for _ in range(12)] + [["run"] * 45, ["x", "y"] * 30]
    texts = [None, "", " \n ", "one", " ".join(["run"] * 20), "p q " * 11, "p q r " * 8, "  " + " ".join(["run"] * 90)]
    for _ in range(60):
        parts = [rng.choices(vocabulary, k=rng.randrange(0, 25)) if rng.random() < 0.6 else rng.choice(passages) for _ in range(rng.randrange(1, 7))]
        text = "".join(w + rng.choice([" ", "\n", " \t"]) for part in parts for w in part)
        texts += [text] * rng.choice([1, 1, 1, 3])
    texts.append(" ".join(rng.choices(vocabulary, k=40_000)))
    rng.shuffle(texts)
    return list(enumerate(texts, start=-7))


def test_kept_words_equal_a_dictionary_of_all_windows(spark):
    rows = made_up_corpus()
    found = remove_repeats(spark.createDataFrame([(d, t, None, "x") for d, t in rows], SCHEMA).repartition(7)).collect()
    assert len(found) == len(rows)
    split = {r.doc_id: (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.kept_text or "")) for r in found}
    assert split == brute_force(rows, 20)
    texts = dict(rows)
    assert all(r.kept_text == texts[r.doc_id] for r in found if not r.n_removed)


def test_equal_windows_have_equal_symbols():
    rng = np.random.default_rng(1)
    import pyarrow as pa

    text = " ".join(f"w{k}" for k in rng.integers(0, 3, 3000))
    words = split_words(pa.array([text, text[100:1500], text[700:]]))
    _, windows, symbols = window_symbols(words.first, words.hash, 20)
    assert len(windows) > 3000
    assert len(set(zip(windows.tolist(), symbols.tolist()))) == len(set(windows.tolist()))


def test_repeated_rows_null_ids_and_second_texts(spark):
    long, other = " ".join(f"a{k}" for k in range(30)), " ".join(f"b{k}" for k in range(30))
    rows = [(1, long), (1, long), (None, long), (2, other), (2, long + " end")]
    found = remove_repeats(spark.createDataFrame([(d, t, None, None) for d, t in rows], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_removed, hashlib.md5(r.kept_text.encode()).hexdigest()) for r in found) == sorted(
        (d or 0, 30 if t.endswith("end") else 0, hashlib.md5((t if not t.endswith("end") else "end").encode()).hexdigest()) for d, t in rows
    )


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
