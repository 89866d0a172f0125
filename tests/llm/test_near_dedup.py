"""Near-duplicate groups against a comparison of every pair of documents."""

import random
import re

from eodlake.llm.components import components
from eodlake.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, kept string, component_id string"


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", folded)
        sets[doc] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


def made_up_corpus():
    """Random sentences with exact copies, chains of small edits, and odd texts."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one\x0btwo", "É é", "é é", "a b c"]
    for _ in range(25):
        text = rng.choices(words, k=rng.choice([6, 30, 120]))
        for _ in range(rng.choice([1, 2, 6])):
            texts.append(rng.choice([" ", "\n", "  "]).join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(words)
    texts.append(" ".join(rng.choices(words, k=30_000)))
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_corpus()
    frame = spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA).repartition(5)
    for size in (4, 5):
        found = near_duplicates(frame, shingle=size).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, size, 80)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_similar_texts_with_unlike_sketches_are_linked(spark):
    """Each pair shares 8 of 10 words, but the sketches differ in 28 bits."""
    rows = [(2 * k + b, " ".join(f"w{k}x{i}" for i in range(b, b + 9)), "", "") for k in (34, 1300) for b in (0, 1)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {68: 68, 69: 68, 2600: 2600, 2601: 2600}


def test_repeated_rows_and_null_ids(spark):
    rows = [(2, "a b c d e f", "", ""), (2, "a b c d e f", "", ""), (1, "a b c d e f", "", ""), (None, "a b c d e f", "", "")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (1, 1, True), (2, 1, False), (2, 1, False)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}
