"""Periodic runs of words: Lyndon roots extended both ways by suffix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.words import slices, split_words, windows
from eodlake.sources.tables import read_table

_RUNS = "array<struct<start: long, length: long, period: long>>"


def _build_tree(words: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """Ukkonen's suffix tree of ``words``, whose last one occurs nowhere else.

    Returns the child of each node by ``node * span + first word`` of the edge, where the edge
    of each node begins and ends (0 for leaves, whose edges reach the end), and ``span``.
    """
    span = max(words) + 1
    children: dict[int, int] = {}
    begins, ends, links = [0], [0], [0]
    node = edge = length = waiting = 0
    for at, word in enumerate(words):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            key = node * span + words[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(begins)
                begins.append(at)
                ends.append(0)
                links.append(0)
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
            else:
                begin = begins[child]
                reach = (ends[child] or at + 1) - begin
                if length >= reach:
                    node, edge, length = child, edge + reach, length - reach
                    continue
                if words[begin + length] == word:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                fork = len(begins)
                children[key] = fork
                children[fork * span + words[begin + length]] = child
                children[fork * span + word] = fork + 1
                begins[child] = begin + length
                begins += [begin, at]
                ends += [begin + length, 0]
                links += [0, 0]
                if unlinked:
                    links[unlinked] = fork
                unlinked = fork
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return children, begins, ends, span


def _tour(edges: np.ndarray, child: np.ndarray, begins: list[int], ends: list[int], span: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in the order of their edges' keys, and how many words each shares with the one before."""
    # Children of a node next to each other, the greatest first, as they are taken from the end of a list.
    order = np.argsort(-edges)
    below, edges_of = child[order].tolist(), np.bincount(edges // span, minlength=len(begins))
    last = np.cumsum(edges_of[::-1])[::-1]
    first, last = (last - edges_of).tolist(), last.tolist()
    suffixes, shared = [], []
    todo, depths, low = [0], [0], 0
    while todo:
        node, depth = todo.pop(), depths.pop()
        if depth < low:
            low = depth
        if node and not ends[node]:
            suffixes.append(begins[node] - depth)
            shared.append(low)
            low = len(begins)
            continue
        depth += ends[node] - begins[node]
        todo += below[first[node] : last[node]]
        depths += [depth] * (last[node] - first[node])
    return np.array(suffixes), np.array(shared, np.int32)


class SuffixTree:
    """Longest common prefixes of any two suffixes, each in constant time.

    An Euler tour of the tree visits the suffixes in order. Where two suffixes branch, the tour
    passes the node that ends what they share, the shallowest one between them. ``rank`` is the
    place of each suffix in that order.
    """

    def __init__(self, words: np.ndarray):
        """``words`` are numbers from 1 on; the end is a word less than all others."""
        children, self._begins, self._ends, self._span = _build_tree([*words.tolist(), 0])
        self._edges, self._child = (np.fromiter(x, np.int64, len(children)) for x in (children.keys(), children.values()))
        suffixes, shared = _tour(self._edges, self._child, self._begins, self._ends, self._span)
        self.rank = np.argsort(suffixes)
        self._lows = [shared]
        while 2 ** len(self._lows) <= len(suffixes):
            half = 2 ** (len(self._lows) - 1)
            self._lows.append(np.minimum(self._lows[-1][:-half], self._lows[-1][half:]))

    def opposite_rank(self) -> np.ndarray:
        """The rank of each suffix where words sort the other way round, and the end still before all of them."""
        word = self._edges % self._span
        edges = self._edges + np.where(word > 0, self._span - 2 * word, 0)
        return np.argsort(_tour(edges, self._child, self._begins, self._ends, self._span)[0])

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes from ``a`` and from ``b`` (never the same) share at their beginning."""
        a, b = self.rank[a], self.rank[b]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(b - a)[1] - 1
        result = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            result[here] = np.minimum(self._lows[k][a[here]], self._lows[k][b[here] - 2**k])
        return result


def _lyndon_ends(rank: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next suffix of lower rank."""
    ranks, ends, open_places = rank.tolist(), [0] * (len(rank) - 1), []
    for at, value in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > value:
            ends[open_places.pop()] = at
        open_places.append(at)
    return np.array(ends)


def runs_of(words: np.ndarray, least: int) -> np.ndarray:
    """Start, end and period of all runs of ``least`` words or more, by start and then period.

    The root of a run, its least rotation in one of the two orders of words, is the longest
    Lyndon word from where it stands. So each place gives one candidate in each order, which is then
    extended both ways as far as its period holds.
    """
    numbers = np.unique(words, return_inverse=True)[1] + 1
    count = len(numbers)
    forward, backward = SuffixTree(numbers), SuffixTree(numbers[::-1])
    begin = np.tile(np.arange(count), 2)
    end = np.concatenate([_lyndon_ends(forward.rank), _lyndon_ends(forward.opposite_rank())])
    start = begin - backward.shared(count - begin, count - end)
    stop, period = end + forward.shared(begin, end), end - begin
    found = stop - start >= np.maximum(least, 2 * period)
    return np.unique(np.stack([start[found], period[found], stop[found]]), axis=1)[[0, 2, 1]]


def _suspects(first: np.ndarray, words: np.ndarray, least: int) -> np.ndarray:
    """Begin and end of the stretches that can hold runs.

    Half the words of a run or more are followed by the same word one period later. So all of it is
    covered by windows of half the least length that occur twice in their document.
    """
    size = -(-least // 2)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.flatnonzero(row[size - 1 :] == row[: len(row) - size + 1])
    keys = windows(words, size)[start] + row[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    again = start[order[np.append(equal, False) | np.append(False, equal)]] if len(start) else start
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + size, -1)
    covered = np.cumsum(cover[:-1]) > 0
    opens = np.zeros(len(words), bool)
    opens[first[:-1][first[:-1] < len(words)]] = True
    begin = np.flatnonzero(covered & (opens | ~np.append(False, covered[:-1])[: len(words)]))
    end = np.flatnonzero(covered & np.append(opens[1:] | ~covered[1:], True)[: len(words)]) + 1
    return np.stack([begin, end], axis=1)[end - begin >= least]


def _find(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], lower=False)
            runs: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            gone = np.zeros(len(words.hash) + 1, np.int64)
            for begin, end in _suspects(words.first, words.hash, least):
                row = np.searchsorted(words.first, begin, side="right") - 1
                start, stop, period = runs_of(words.hash[begin:end], least)
                np.add.at(gone, begin + start + period, 1)
                np.add.at(gone, begin + stop, -1)
                starts = (start + begin - words.first[row]).tolist()
                runs[row] += [{"start": s, "length": n, "period": p} for s, n, p in zip(starts, (stop - start).tolist(), period.tolist())]
            stays = np.cumsum(gone[:-1]) == 0
            texts = []
            for k, text in enumerate(batch["text"].to_pylist()):
                kept = (text or "").encode().split()
                if runs[k]:
                    kept = [kept[at] for at in np.flatnonzero(stays[words.first[k] : words.first[k + 1]])]
                texts.append(b" ".join(kept).decode())
            yield pa.record_batch([batch["doc_id"], pa.array(np.diff(words.first)), pa.array(runs, _ARROW_RUNS), pa.array(texts, pa.string())],
                                  ["doc_id", "n_words", "runs", "collapsed"])

    return run


_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 12) -> DataFrame:
    """Stretches of each text in which the same words come round again and again.

    Texts are split at ASCII white space. A run has at least ``least`` words and twice its period,
    the smallest distance at which all its words repeat, and no neighbouring word continues it.
    Returns per input row ``doc_id``, ``n_words``, ``runs`` (``start``, counted from 0, ``length`` and ``period``
    in words, by start and then period) and ``collapsed``: the text, its words joined by one space,
    without what any run repeats after its first period.

    A null, empty or blank text has no words, no runs and collapses to an empty text. Rows are judged one
    by one, so null and repeated ids don't matter. Words are compared by 64-bit hashes.

    Nothing is shuffled. Trees are built only for stretches whose every word lies in a short
    window that its document repeats, since all others are free of runs; a tree takes about 500 bytes
    for each word of its stretch.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_find(least), f"doc_id {id_type}, n_words long, runs {_RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, how many runs it has, its longest one, and digests of all runs and of the text without repetitions."""
    found = find_runs(docs)
    # The longest run; of equal ones the first, then the one of smallest period.
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run["length"]).alias("shortness"), run["start"].alias("start"), run["period"].alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    found = found.withColumn("longest", longest)
    length = -F.col("longest.shortness")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"), F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.shortness div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the periodic runs of all documents."""
    return run_digests(read_table(spark, tables_dir, "documents"))
