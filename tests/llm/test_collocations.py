"""Ranked phrases against dictionaries of all word sequences."""

import random
import re
from collections import Counter

import numpy as np

from eodlake.llm.collocations import count_pairs, document_collocations, mine_collocations, ranks_of
from eodlake.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def brute_force(rows, least, longest, most, percent):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[k : k + size]) for k in range(len(words) - size + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = set()
    for (lang, *words), a in candidates.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                part = (lang, *words[k : k + size])
                if 100 * a >= percent * candidates[part]:
                    covered.add(part)
    result = []
    for lang in totals:
        ranked = []
        for (own, *words), a in candidates.items():
            if own == lang and (own, *words) not in covered:
                cuts = []
                for k in range(1, len(words)):
                    left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
                    cuts.append((2000000 * a // (left + right), k, left, right))
                score, _, left, right = min(cuts)
                ranked.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], start=1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_corpus():
    """Random texts of common and rare words with fixed phrases, in several languages and spellings."""
    rng = random.Random(8)
    phrases = ["new york city", "as well as", "la la la la la", "ünï cödé", "zwischen den jahren", "a b", "New\tYork"]
    rows = [(None, "en"), ("", "en"), (" .,\n", None), ("alone", None), ("x" * 3000, "de"), ("one, two. three", "en")]
    for _ in range(400):
        words = [rng.choice(phrases) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(rng.randrange(1, 60))]
        rows.append(("".join(w + rng.choice([" ", " ", " ", "  ", ", ", "\n", "; "]) for w in words), rng.choice(["en", "en", "de", None])))
    rows.append((" ".join(f"w{k % 7}" for k in range(50_000)), "fr"))
    return [*rows, *rows[-20:-1]]


def test_phrases_equal_dictionaries_of_all_sequences(spark):
    rows = made_up_corpus()
    frame = spark.createDataFrame([(k // 3, text, lang, "x", None) for k, (text, lang) in enumerate(rows)], SCHEMA).repartition(6)
    for least, longest, most, percent in ((30, 4, 2000, 80), (5, 3, 10, 50)):
        found = mine_collocations(frame, least=least, longest=longest, most=most, percent=percent)
        expected = brute_force(rows, least, longest, most, percent)
        assert expected and sorted(map(tuple, found.collect())) == expected


def test_pairs_are_counted_with_and_without_ranks():
    rng = np.random.default_rng(3)
    left, right = ((rng.zipf(1.3, 100_000) % 3000).astype(np.uint64) * np.uint64(7919) for _ in range(2))
    expected = Counter(zip(left.tolist(), right.tolist()))
    for ranked in (np.zeros(0, np.uint64), np.arange(0, 2000, dtype=np.uint64) * np.uint64(7919)):
        (codes, counts), (x, y, others) = count_pairs(left, right, ranked)
        known = zip(*(ranked[ranks].tolist() for ranks in ranks_of(codes)), counts.tolist())
        pairs = [*known, *zip(x.tolist(), y.tolist(), others.tolist())]
        assert len(pairs) == len(expected) and {(a, b): n for a, b, n in pairs} == expected


def test_no_rows(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_phrases_of_a_table(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in read_table(spark, tables, "documents").select("text", "lang").collect()]
    assert sorted(map(tuple, document_collocations(spark, tables).collect())) == brute_force(rows, 30, 4, 2000, 80)
