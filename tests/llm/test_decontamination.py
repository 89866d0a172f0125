"""Benchmark passages against a search of every window at every place."""

import random
import re

from eodlake.llm.decontamination import find_benchmark_passages

SCHEMA = "doc_id long, text string, items string, hits string"


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def brute_force(docs, items, size):
    found = []
    for doc, text in docs:
        words, hits, ids = words_of(text), set(), set()
        for item, item_text in items:
            own = words_of(item_text)
            for k in range(max(1, len(own) - size + 1) if own else 0):
                window = own[k : k + size]
                for p in range(len(words) - len(window) + 1):
                    if words[p : p + len(window)] == window:
                        hits.update(range(p, p + len(window)))
                        ids.add(item)
        found.append((doc, len(words), sorted(hits), sorted(ids - {None})))
    return found


def made_up_tables():
    """Items quoted whole, in part and with other punctuation, next to odd texts."""
    rng = random.Random(9)
    vocabulary = ["the", "of", "É", "a1", "7"] + [f"w{k}" for k in range(30)]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 9, 10, 11, 30])))) for k in range(-2, 25)]
    items += [(90, None), (91, ""), (92, "?!"), (None, "only here and nowhere else to be found"), (3, items[5][1]), (4, items[6][1]), (2**60 + 1, items[7][1])]
    docs = [None, "", "..", "The", "only HERE and-nowhere else, to be found!"]
    for _ in range(40):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            quoted = words_of(rng.choice(items)[1])
            cut = rng.randrange(len(quoted) + 1)
            parts += rng.choice([quoted, quoted[cut:], rng.choices(vocabulary, k=8)])
        docs.append("".join(w.upper() + rng.choice([" ", "-", "\n", "? "]) for w in parts))
    docs.append(" ".join(rng.choices(vocabulary, k=5_000)))
    return list(enumerate(docs)) + [(None, docs[7]), (7, docs[9])], items


def test_hits_equal_a_search_at_every_place(spark):
    docs, items = made_up_tables()
    frame = spark.createDataFrame([(d, t, "x", None) for d, t in docs], SCHEMA).repartition(3)
    table = spark.createDataFrame([(t, i, 1) for i, t in items], "text string, item_id long, doc_id int")
    for block in (10, 100_000):
        found = find_benchmark_passages(frame, table, block=block).collect()
        assert sorted(((r.doc_id, r.n_words, r.hits, r.items) for r in found), key=repr) == sorted(brute_force(docs, items, 10), key=repr)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "")], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hits, r.items) for r in find_benchmark_passages(docs, items).collect()] == [(2, [], [])]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
