"""Counts of the quality rules against plain Python, and the limits of groups."""

import random
import re
from collections import Counter

from eodlake.llm.quality_rules import judge_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {p for k, w in enumerate(windows) if often[w] > 1 for p in (k, k + 1, k + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_base_rules(spark):
    rng = random.Random(4)
    texts = [None, "", "\n \n", "one", "a b", "a b c", "a a a a", "é 🙂 ##\n\n##\n##", "x\r\nx\r\n", "\x0b|a\x0c<b>"]
    texts += [rng.choice(["", " "]).join(rng.choices(["a ", "b ", "c\n", "d&", "\t"], k=rng.randrange(300))) for _ in range(80)]
    texts.append(" ".join(f"w{rng.randrange(300)}" for _ in range(30_000)))
    frame = spark.createDataFrame([(k, t, rng.choice(["en", None]), rng.choice(["s", None]), "") for k, t in enumerate(texts)], SCHEMA)
    for row in judge_quality(frame).collect():
        n_words, *rest = counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (n_words, *rest)
        assert row.base_failed == (n_words < 50 or 100 * rest[-1] > 50 * n_words)
        assert not (row.base_failed and row.kept)
    assert judge_quality(frame.limit(0)).count() == 0


def test_limits_follow_the_group(spark):
    """Symbols are usual in one source and stand out in the other."""
    rng = random.Random(6)
    prose = lambda: [f"w{rng.randrange(10**6)}" for _ in range(100)]
    code = lambda: [w + "##" for w in prose()]
    rows = [(k, " ".join(prose()), "en", "prose", "") for k in range(300)] + [(1000 + k, " ".join(code()), "en", "code", "") for k in range(300)]
    rows.append((5000, " ".join(code()), "en", "prose", ""))
    assert {r.doc_id for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect() if not r.kept} == {5000}
