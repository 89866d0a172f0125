"""Language-model scores from a log-frequency Bloom filter of word and word-pair counts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.words import longs, mix, slices, split_words
from eodlake.session import checkpoint_root
from eodlake.sources.tables import read_table

# A gram's segment of the filter are the first bits of its hash. Each segment is as large as its grams need.
SEGMENT_BITS = 12

# The filter goes to the workers in blocks of this size, as many as the corpus needs; they hold one at a time.
BLOCK_BYTES = 32 << 20

# Bits set for each level of a count.
PROBES = 5

# Levels for each doubling of a count, by length of the word sequence.
STEPS = {1: 8, 2: 2}

# The least count of each level from 0 on; small counts that are closer than a step have a level each.
COUNTS = {length: np.append(0, np.unique(np.ceil(2 ** (np.arange(62 * steps) / steps)))) for length, steps in STEPS.items()}

# Bits set for each bit of the filter: a level that isn't stored is found once in 180 times.
FILLED = 0.44

# Weights that the single-word estimate may have, in observations of the word before.
PRIORS = tuple(2.0**k for k in range(1, 18, 2))

# Words whose exact counts go to every worker; those of all others are joined.
FREQUENT_WORDS = 300_000

# Tokens that a task gathers before it hands on their counts, counts before it stores them, and tokens before it looks them up.
_GATHER, _STORE, _LOOK_UP = 4_000_000, 500_000, 1_000_000

END = np.uint64(0x632BE59BD9B4E019)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words and an end token, and where each text's tokens begin."""
    words = split_words(texts)
    return np.insert(words.hash, words.first[1:], END), words.first + np.arange(len(words.first))


def pairs_of(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the one before it (the end token at the start of a text) and their pair."""
    before = np.append(END, tokens[:-1])[: len(tokens)]
    before[first[:-1]] = END
    return before, mix(before * np.uint64(0xBF58476D1CE4E5B9) + tokens)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept: dict[int, list[np.ndarray]] = {1: [], 2: []}

    def counted() -> Iterator[pa.RecordBatch]:
        for order, parts in kept.items():
            names, counts = np.unique(np.concatenate(parts), return_counts=True)
            for k in range(0, len(names), 100_000):
                part = slice(k, k + 100_000)
                yield pa.record_batch([pa.array(np.full(len(names[part]), order, np.int32)), longs(names[part]), pa.array(counts[part])], ["order", "gram", "n"])
            parts.clear()

    for batch in slices(batches, "text"):
        tokens, first = tokens_of(batch["text"])
        kept[1].append(tokens)
        kept[2].append(pairs_of(tokens, first)[1])
        if sum(map(len, kept[1])) >= _GATHER:
            yield from counted()
    if kept[1]:
        yield from counted()


def _segment(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SEGMENT_BITS)).astype(np.int64)


def _places(grams: np.ndarray, level: int, size: np.ndarray) -> Iterator[np.ndarray]:
    """The bits, within its segment of ``size`` bits, that stand for each gram at a level."""
    value = mix(grams + np.uint64(level))
    step = (value >> np.uint64(32)) | np.uint64(1)
    for _ in range(PROBES):
        yield (((value & np.uint64(0xFFFFFFFF)) * size.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        value = value + step


def segments_of(grams: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The segments of sorted grams and their bits, in which each gram has all levels up to its own."""
    segment = _segment(grams)
    first = np.flatnonzero(np.diff(segment, prepend=-1))
    sizes = np.ceil(np.add.reduceat(levels, first) * (PROBES / FILLED / 64)).astype(np.int64) * 64
    ends = np.cumsum(sizes)
    own = np.repeat(np.arange(len(first)), np.diff(first, append=len(grams)))
    bits, left, level = np.zeros(ends[-1], bool), np.arange(len(grams)), 1
    while len(left):
        at = own[left]
        for place in _places(grams[left], level, sizes[at]):
            bits[place + (ends - sizes)[at]] = True
        level += 1
        left = left[levels[left] >= level]
    packed = np.packbits(bits, bitorder="little")
    return segment[first], [packed[(end - size) // 8 : end // 8].tobytes() for end, size in zip(ends, sizes)]


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal grams, which come sorted; hand on whole segments, and the words with their counts."""
    names = ["segment", "bits", "word", "seen"]

    def filled(orders: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        orders, grams, counts = orders[first], grams[first], np.add.reduceat(counts, first)
        levels = np.where(orders == 1, *(np.searchsorted(COUNTS[length], counts, "right") - 1 for length in (1, 2)))
        segments, bits = segments_of(grams, levels)
        none = pa.nulls(len(segments), pa.int64())
        yield pa.record_batch([pa.array(segments), pa.array(bits, pa.binary()), none, none], names)
        words = orders == 1
        none = pa.nulls(int(words.sum()))
        yield pa.record_batch([none.cast(pa.int64()), none.cast(pa.binary()), longs(grams[words]), pa.array(counts[words])], names)

    kept, rows, enough = [], 0, _STORE
    for batch in batches:
        kept.append((np.asarray(batch["order"]), np.asarray(batch["gram"]).view(np.uint64), np.asarray(batch["n"])))
        rows += batch.num_rows
        if rows >= enough:
            columns = [np.concatenate(x) for x in zip(*kept)]
            whole = int(np.flatnonzero(np.diff(_segment(columns[1]), prepend=-1))[-1])
            if whole:
                yield from filled(*(x[:whole] for x in columns))
            kept, rows = [tuple(x[whole:].copy() for x in columns)], rows - whole
            enough = max(_STORE, 2 * rows)
    if rows:
        yield from filled(*(np.concatenate(x) for x in zip(*kept)))


class Layout(NamedTuple):
    """For each segment the block that has it (-1: none has), and its first bit and number of bits there."""

    block: np.ndarray
    start: np.ndarray
    size: np.ndarray


def _blocks(context: SparkContext, filled: DataFrame) -> tuple[Layout, list[Broadcast]]:
    """Broadcast all segments in blocks; only one block is in the driver's memory at a time."""
    layout = Layout(*(np.full(1 << SEGMENT_BITS, x, np.int64) for x in (-1, 0, 0)))
    blocks, parts, length = [], [], 0
    for row in filled.toLocalIterator(prefetchPartitions=True):
        if parts and length + len(row.bits) > BLOCK_BYTES:
            blocks.append(context.broadcast(np.frombuffer(b"".join(parts), np.uint8)))
            parts, length = [], 0
        for values, value in zip(layout, (len(blocks), length * 8, len(row.bits) * 8)):
            values[row.segment] = value
        parts.append(row.bits)
        length += len(row.bits)
    if parts:
        blocks.append(context.broadcast(np.frombuffer(b"".join(parts), np.uint8)))
    return layout, blocks


def _bits(block: Broadcast) -> np.ndarray:
    """A block's content; ``value`` would keep every block that was read in the worker's memory."""
    path = getattr(block, "_path", None)
    return block.load_from_path(path) if path else block.value


def stored_levels(table: np.ndarray, start: np.ndarray, size: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Levels of grams whose segments begin at ``start``: they are probed upwards until one is missing."""
    found, alive, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 1
    while len(alive):
        there, begin = np.ones(len(alive), bool), start[alive]
        for place in _places(grams[alive], level, size[alive]):
            place += begin
            there &= (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        alive = alive[there]
        found[alive] = level
        level += 1
    return found


def _look_up(layout: Layout, blocks: list[Broadcast], grams: np.ndarray) -> np.ndarray:
    """Levels of any grams, from one block after the other."""
    found, segment = np.zeros(len(grams), np.int64), _segment(grams)
    holder = layout.block[segment]
    for k, block in enumerate(blocks):
        own = np.flatnonzero(holder == k)
        if len(own):
            at = segment[own]
            found[own] = stored_levels(_bits(block), layout.start[at], layout.size[at], grams[own])
    return found


def count_of(levels: np.ndarray, length: int) -> np.ndarray:
    """The least count that has each level."""
    return COUNTS[length][np.minimum(levels, len(COUNTS[length]) - 1)]


def log_probabilities(pair: np.ndarray, context: np.ndarray, alone: np.ndarray) -> Iterator[np.ndarray]:
    """Log10 probability of each token after the one before it, under each of ``PRIORS``."""
    for prior in PRIORS:
        yield np.log10((pair + prior * alone) / (context + prior))


def _score(model: Broadcast, blocks: list[Broadcast]):
    def scored(kept: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        layout, names, counts, total, distinct = model.value
        rows = pa.Table.from_batches([x[0] for x in kept]).combine_chunks().to_batches()[0]
        tokens = np.concatenate([x[1] for x in kept])
        first = np.cumsum(np.concatenate([[0], *(np.diff(x[2]) for x in kept)]))
        pairs = pairs_of(tokens, first)[1]
        own, place = np.unique(tokens, return_inverse=True)
        levels = _look_up(layout, blocks, np.concatenate([own, pairs]))
        single = count_of(levels[: len(own)], 1)
        context = np.roll(single[place], 1)
        context[first[:-1]] = single[np.searchsorted(own, END)]
        alone = (single[place] + 1) / (total + distinct + 1)
        pair = np.minimum(count_of(levels[len(own) :], 2), np.minimum(context, single[place]))
        at = np.minimum(np.searchsorted(names, own), max(len(names) - 1, 0))
        frequent = names[at] == own if len(names) else np.zeros(len(own), bool)
        exact = np.where(frequent, counts[at] if len(names) else 0, 0)
        logs = np.log10(exact + 1.0)
        rare = np.flatnonzero(~frequent[place])
        ends = np.searchsorted(rare, first).astype(np.int32)
        total_of = lambda values: np.add.reduceat(values, first[:-1])
        sums = lambda values: pa.array(total_of(values))
        scores = np.stack([total_of(x) for x in log_probabilities(pair, context, alone)], axis=1)
        # A training text is judged as if it weren't in the counts: each token leaves out its own occurrence.
        trained = np.repeat(~np.asarray(rows["held_out"]), np.diff(first))
        others = [np.maximum(x[trained] - 1, 0) for x in (pair, context, single[place])]
        fit = [float(x.sum()) for x in log_probabilities(*others[:2], (others[2] + 1) / (total + distinct + 1))]
        fits = pa.array([fit, *[None] * (len(rows) - 1)], pa.list_(pa.float64()))
        lists = pa.ListArray.from_arrays(np.arange(0, scores.size + 1, len(PRIORS), dtype=np.int32), scores.ravel())
        return pa.record_batch(
            [*rows.columns, pa.array(np.diff(first)), sums(frequent[place].astype(np.int64)), sums(logs[place]), lists, fits,
             pa.ListArray.from_arrays(ends, longs(tokens[rare]))],
            ["row", "doc", "held_out", "n_tokens", "n_known", "logs", "scores", "fit", "rare"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []
        for batch in slices(batches, "text"):
            kept.append((batch.select(["row", "doc", "held_out"]), *tokens_of(batch["text"])))
            if sum(len(x[1]) for x in kept) >= _LOOK_UP:
                yield scored(kept)
                kept = []
        if kept:
            yield scored(kept)

    return run


def score_texts(docs: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each text under a model of the rows where ``held_out`` is false.

    A-Z are folded and texts split at ASCII white space; an end token follows the words, so
    an empty or null text is one token. A word's probability after another is their pair
    count, smoothed by some observations of the single word: as many of ``PRIORS`` as make the training
    texts most likely when each word's own occurrence is left out. The model reads all counts
    from a log-frequency Bloom filter: a count is stored as as many members as it has levels
    and read by probing one level after the other. The filter grows with the corpus, so that
    it has every word and word pair of the training rows, those seen once too. Workers look
    counts up in one block of it after the other.

    Returns per input row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (from exact single-word counts with one added)
    and ``score``. A null ``held_out`` counts as false. Repeated rows are scored row by row and
    counted as often as they occur. Without training rows every token is unknown.

    Exact counts of the most frequent words go to every worker; only rarer words, none of
    which can dominate a task, are joined with theirs.
    """
    checkpoint_root(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    filled = (
        docs.where("NOT held_out").select("text").mapInArrow(_count, "order int, gram long, n long")
        .repartition(F.shiftrightunsigned("gram", 64 - SEGMENT_BITS)).sortWithinPartitions("gram")
        .mapInArrow(_fill, "segment long, bits binary, word long, seen long").checkpoint()
    )
    layout, blocks = _blocks(context, filled.where("segment IS NOT NULL").select("segment", "bits"))
    words = filled.where("word IS NOT NULL").select("word", "seen", F.floor(F.log2("seen") * STEPS[1]).alias("level"))
    sizes = {r.level: r.words for r in words.groupBy("level").agg(F.count("word").alias("words")).collect()}
    total, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("seen")).first()

    common, room = 1 << 30, FREQUENT_WORDS
    for own in sorted(sizes, reverse=True):
        room -= sizes[own]
        if room < 0:
            break
        common = own
    known = words.where(F.col("level") >= common).toArrow()
    names, counts = known["word"].to_numpy().view(np.uint64), known["seen"].to_numpy()
    order = np.argsort(names)
    model = context.broadcast((layout, names[order], counts[order], total, distinct))

    scored = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _score(model, blocks), "row long, doc long, held_out boolean, n_tokens long, n_known long, logs double, scores array<double>, fit array<double>, rare array<long>"
    ).checkpoint()
    fit = scored.where("fit IS NOT NULL").agg(*(F.coalesce(F.sum(F.col("fit")[k]), F.lit(0.0)) for k in range(len(PRIORS)))).first()
    best = max(range(len(PRIORS)), key=lambda k: fit[k])
    rest = (
        scored.select("row", F.explode("rare").alias("word")).join(words, "word")
        .groupBy("row").agg(F.count("seen").alias("more_known"), F.sum(F.log10(F.col("seen") + 1)).alias("more_logs"))
    )
    nothing = F.lit(0)
    return scored.join(rest, "row", "left").select(
        F.col("doc").alias("doc_id"), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", nothing)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", nothing) - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"), F.col("scores")[best].alias("score"),
    )


def held_out_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model that has not seen one in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
