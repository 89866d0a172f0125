"""Dropped lines against a dictionary of all lines."""

import hashlib
import random
import re

from eodlake.llm.line_dedup import drop_repeated_lines, texts_without_repeated_lines
from eodlake.sources.tables import read_table

SCHEMA = "doc_id long, text string, line string, n_lines string"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def brute_force(rows, least_length, least_documents):
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= least_length:
                holders.setdefault(key(line), set()).add(doc)
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders.get(key(x), ())) < least_documents or min(holders[key(x)]) == doc]
        result.append((doc, len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)))
    return sorted(result, key=repr)


def made_up_corpus():
    """Texts that share lines in several spellings, with rows that repeat an id, have none, or have odd texts."""
    rng = random.Random(9)
    shared = ["All rights reserved", "ÉCOLE numéro un", "école numéro un", "nine char", "ten  chars", "x" * 5000, "", "   ", "日本語日本語日本語日", "日本語日本語日本語日本"]
    texts = [None, "", "\n", "\n\n", "All rights reserved", "all RIGHTS reserved\r\n", "\x0ball rights reserved\x0c"]
    for k in range(150):
        lines = [rng.choice(shared) if rng.random() < 0.5 else f"line {rng.randrange(60)} of text {rng.randrange(3)}" for _ in range(rng.randrange(1, 9))]
        texts.append("\n".join(rng.choice(["", " ", "\t"]) + (x.upper() if rng.random() < 0.2 else x) + rng.choice(["", "\r"]) for x in lines))
    texts.append("\n".join(f"line {k % 60} of text 1" for k in range(30_000)))
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    return [*rows, *rows[10:13], (20, "All rights reserved\nanother text of 20"), (None, "All rights reserved"), (None, None)]


def test_kept_lines_equal_a_dictionary_of_all_lines(spark):
    rows = made_up_corpus()
    frame = spark.createDataFrame([(doc, text, "x", None) for doc, text in rows], SCHEMA).repartition(5)
    for length, documents in ((10, 2), (1, 4)):
        found = drop_repeated_lines(frame, least_length=length, least_documents=documents)
        assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rows, length, documents)


def test_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_digests_of_a_table(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    expected = [(doc, n, dropped, hashlib.sha256((text or "").encode()).hexdigest()) for doc, n, dropped, text in brute_force(rows, 10, 2)]
    assert sorted(map(tuple, texts_without_repeated_lines(spark, tables).collect())) == sorted(expected)
