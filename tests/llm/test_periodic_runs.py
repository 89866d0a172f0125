"""Periodic runs against a search through all periods of a text."""

import hashlib
import random

from eodlake.llm.periodic_runs import find_runs, run_digests

SCHEMA = "doc_id long, text string, runs string"


def brute_force(text, least):
    """Runs by start and period, and the words that no run repeats."""
    words, found = (text or "").encode().split(), {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= max(period, least - period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    gone = {at for (start, stop), period in found.items() for at in range(start + period, stop)}
    runs = sorted((start, stop - start, period) for (start, stop), period in found.items())
    return sorted(runs, key=lambda run: (run[0], run[2])), [w for k, w in enumerate(words) if k not in gone]


def made_up_corpus():
    """Random texts of few words, with runs inside runs, next to each other and across lines, and odd texts."""
    rng = random.Random(4)
    texts = [None, "", " \n", "a", "a " * 11, "a " * 12, "a " * 13, "a b " * 6, "a b c d e f " * 2, "É é " * 9, "A a " * 9, "x\x0by\x0cz\rx\ty\nz " * 3]
    for _ in range(200):
        text = rng.choices("abcdefgh"[: rng.choice([2, 3, 8])], k=rng.randrange(0, 60))
        for _ in range(rng.randrange(3)):
            at, period = rng.randrange(len(text) + 1), rng.randrange(1, 12)
            text[at:at] = text[at : at + period] * rng.randrange(2, 6)
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    texts.append(" ".join(f"w{k * k % 997}" for k in range(9000)))
    return texts


def test_runs_equal_a_search_through_all_periods(spark):
    texts = made_up_corpus()
    rows = [(None if k % 50 == 7 else k // 2, text, "x") for k, text in enumerate(texts)]
    for least in (12, 5):
        found = find_runs(spark.createDataFrame(rows, SCHEMA).coalesce(1), least=least).collect()
        assert [r.doc_id for r in found] == [r[0] for r in rows]
        for text, row in zip(texts, found):
            runs, kept = brute_force(text, least)
            assert [tuple(run) for run in row.runs] == runs
            assert row.collapsed == b" ".join(kept).decode() and row.n_words == len((text or "").encode().split())


def test_digests(spark):
    rows = [(1, "a b c " * 5 + "d " * 15, None), (2, None, None)]
    first, second = sorted(run_digests(spark.createDataFrame(rows, SCHEMA)).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 2, 0, 15, 3, 5000, digest("0,15,3\n15,15,1\n"), digest("a b c d"))
    assert tuple(second) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_no_rows(spark):
    assert find_runs(spark.createDataFrame([], SCHEMA)).collect() == []
