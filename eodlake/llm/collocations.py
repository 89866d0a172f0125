"""Word combinations that occur together more often than apart, counted in tiles of ranked pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodlake.llm.fixed_filter import key_filter, passes
from eodlake.llm.words import longs, mix, slices, split_words
from eodlake.session import checkpoint_root
from eodlake.sources.tables import read_table

# The most frequent phrases of each length have a rank; pairs of them are counted in tiles.
RANKED = 1 << 16
TILE_BITS = 8

# From this many pairs on, a tile is counted by direct address, below it by sorting.
DENSE = 1 << (2 * TILE_BITS - 4)

# Pairs that a task gathers before it counts them.
GATHERED = 1_000_000

# These end a piece of text, and phrases stay within pieces; space and tab end a word.
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATORS = _ENDS.copy()
_SEPARATORS[[0x20, 0x09]] = True


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of the phrase that starts with ``left`` and ends with ``right``, each one word shorter."""
    return mix(left * np.uint64(0xBF58476D1CE4E5B9) + right)


def _words_of(batch: pa.RecordBatch) -> tuple:
    """Words of a batch, a key for each that also names its language, and the number of its piece."""
    words = split_words(batch["text"], _SEPARATORS)
    row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
    keys = mix(words.hash + np.asarray(batch["lang_key"]).view(np.uint64)[row])
    return words, row, keys, np.cumsum(_ENDS[words.data])[words.start] + row


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, row, keys, _ = _words_of(batch)
        keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
        data = words.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
        yield pa.record_batch([batch["lang"].take(pa.array(row[first])), pa.array(texts, pa.string()), longs(keys), pa.array(counts, pa.int64())], ["lang", "phrase", "key", "n"])


def count_pairs(left: np.ndarray, right: np.ndarray, ranked: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs of keys with their counts. ``ranked`` holds the most frequent keys, the first one first.

    Pairs of ranked keys fall into square tiles by their ranks and are returned as codes of tile
    and cell. Crowded tiles, mostly those of low ranks, are counted by direct address, the others as
    sorted coordinates, and so are pairs with a key that has no rank, which keep their keys.
    """
    order = np.argsort(ranked)

    def rank(keys: np.ndarray) -> np.ndarray:
        if not len(ranked):
            return np.full(len(keys), -1)
        place = order[np.minimum(np.searchsorted(ranked, keys, sorter=order), len(ranked) - 1)]
        return np.where(ranked[place] == keys, place, -1)

    x, y = rank(left), rank(right)
    known = (x >= 0) & (y >= 0)
    x, y, left, right = x[known], y[known], left[~known], right[~known]
    low, cells = (1 << TILE_BITS) - 1, 1 << 2 * TILE_BITS
    tile, cell = (x >> TILE_BITS) << TILE_BITS | y >> TILE_BITS, (x & low) << TILE_BITS | y & low
    sizes = np.bincount(tile, minlength=1)
    crowded = np.flatnonzero(sizes >= DENSE)
    dense = [np.bincount(cell[tile == k], minlength=cells) for k in crowded]
    sparse, counts = np.unique((tile * cells + cell)[sizes[tile] < DENSE], return_counts=True)
    codes = np.concatenate([sparse, *(k * cells + np.flatnonzero(n) for k, n in zip(crowded, dense))])
    counts = np.concatenate([counts, *(n[n > 0] for n in dense)])
    _, first, others = np.unique(pair_key(left, right), return_index=True, return_counts=True)
    return (codes, counts), (left[first], right[first], others)


def ranks_of(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two ranks behind each code of tile and cell."""
    low = (1 << TILE_BITS) - 1
    tile, cell = codes >> 2 * TILE_BITS, codes & (1 << 2 * TILE_BITS) - 1
    return (tile >> TILE_BITS) << TILE_BITS | cell >> TILE_BITS, (tile & low) << TILE_BITS | cell & low


def _pair_counts(length: int, broadcast):
    """Counts of the pairs of overlapping phrases of ``length`` words that are both frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, frequent = broadcast.value
        lefts, rights, gathered = [], [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            (codes, n), (left, right, others) = count_pairs(np.concatenate(lefts), np.concatenate(rights), ranked)
            for columns in ([pa.array(codes), pa.nulls(len(codes), pa.int64()), pa.array(n)], [longs(left), longs(right), pa.array(others)]):
                yield from pa.table(columns, ["left", "right", "n"]).to_batches(50_000)

        for batch in slices(batches, "text"):
            _, _, keys, piece = _words_of(batch)
            for _ in range(length - 1):
                keys = pair_key(keys[:-1], keys[1:])
            found = passes(frequent, keys)
            pair = np.flatnonzero(found[:-1] & found[1:] & (piece[: len(keys) - 1] == piece[length:])) if len(keys) > 1 else np.zeros(0, np.int64)
            lefts.append(keys[pair])
            rights.append(keys[pair + 1])
            gathered += len(pair)
            if gathered >= GATHERED:
                yield from counted()
                lefts, rights, gathered = [], [], 0
        if gathered:
            yield from counted()

    return run


def _named(broadcast):
    """Give pairs of ranked phrases the keys of these, and all pairs their own key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = broadcast.value[0]
        for batch in batches:
            coded = np.asarray(batch["right"].is_null())
            left, right = (np.array(batch[side].fill_null(0)).view(np.uint64) for side in ("left", "right"))
            x, y = ranks_of(left[coded].view(np.int64))
            left[coded], right[coded] = ranked[x], ranked[y]
            yield pa.record_batch([longs(pair_key(left, right)), longs(left), longs(right), batch["a"]], ["key", "left", "right", "a"])

    return run


def _longer(docs: DataFrame, phrases: DataFrame, length: int, least: int) -> tuple[DataFrame, DataFrame]:
    """The frequent phrases of one word more, and the greatest count among those around each given phrase."""
    ranked = phrases.orderBy(F.desc("a"), "key").limit(RANKED).select("key").toArrow()["key"].to_numpy().view(np.uint64)
    broadcast = docs.sparkSession.sparkContext.broadcast((ranked, key_filter(phrases.select("key"))))
    pairs = docs.mapInArrow(_pair_counts(length, broadcast), "left long, right long, n long")
    pairs = pairs.groupBy("left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    pairs = pairs.mapInArrow(_named(broadcast), "key long, left long, right long, a long").checkpoint()
    begin = phrases.select(F.col("key").alias("left"), "lang", F.col("phrase").alias("begin"), F.col("heads").alias("heads"))
    end = phrases.select(F.col("key").alias("right"), F.substring_index("phrase", " ", -1).alias("end"), F.col("tails").alias("tails"))
    longer = pairs.join(begin, "left").join(end, "right").select(
        "lang", F.concat_ws(" ", "begin", "end").alias("phrase"), "key", "a", *(F.concat(side, F.array("a")).alias(side) for side in ("heads", "tails"))
    )
    around = pairs.select(F.explode(F.array("left", "right")).alias("key"), "a").groupBy("key").agg(F.max("a").alias("around"))
    return longer.checkpoint(), around


# The lowest-scoring cut, the first of equal ones. ``heads`` counts the first 1, 2, ... words, ``tails`` the last ones.
_WEAKEST_CUT = """
array_min(transform(sequence(1, size(heads) - 1), k -> struct(
    cast(a AS decimal(20, 0)) * 2000000BD div cast(heads[k - 1] + tails[size(tails) - k - 1] AS decimal(20, 0)) AS score,
    k, heads[k - 1] AS l, tails[size(tails) - k - 1] AS r)))
"""


def mine_collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least: int = 30, longest: int = 4, most: int = 2000, percent: int = 80) -> DataFrame:
    """The ``most`` phrases of each language whose words belong together most closely.

    A-Z are folded. Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at
    spaces and tabs. A phrase is 2 to ``longest`` consecutive words of a piece that occur ``least`` times or
    more in the language. Cut in two, it scores ``2000000 * a / (l + r)``, where ``a``, ``l`` and
    ``r`` count the phrase, its first and its second part; its weakest cut counts. A phrase is left out if
    a longer one around it occurs ``percent`` / 100 as often or more.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``,
    by score, then count, then phrase. A null language is ``und``; a null or empty text has no
    words; every row counts, repeated ones too. Words are told apart by 64-bit hashes.

    Phrases grow by one word at a time: two frequent ones that overlap in all but one word make a
    pair, and frequent pairs are ranked anew for the next length. The workers get a fixed number of ranked
    phrases and a filter of fixed size; all other pairs are counted too, only less densely.
    """
    checkpoint_root(docs.sparkSession)
    lang = F.coalesce(lang_column, F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.col(text_column).alias("text"))
    words = docs.mapInArrow(_word_counts, "lang string, phrase string, key long, n long").groupBy("lang", "phrase", "key").agg(F.sum("n").alias("a")).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    phrases = words.where(F.col("a") >= least).withColumns({"heads": F.array("a"), "tails": F.array("a")})
    found = []
    for length in range(1, longest):
        longer, around = _longer(docs.select("lang_key", "text"), phrases, length, least)
        if length > 1:
            found.append(phrases.join(around, "key", "left").where(f"around IS NULL OR 100 * around < {percent} * a").drop("around"))
        phrases = longer
    candidates = phrases
    for shorter in found:
        candidates = candidates.unionByName(shorter)
    scored = candidates.withColumn("cut", F.expr(_WEAKEST_CUT)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # The best of each part first, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest word combinations of each language in all documents."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
