"""Repeated passages: recompression gives equal passages equal symbols, which reveal them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eodlake.llm.fixed_filter import key_filter, passes
from eodlake.llm.joins import join_counted
from eodlake.llm.words import longs, mix, ranges, slices, split_words, windows
from eodlake.session import checkpoint_root
from eodlake.sources.tables import read_table

# Rounds of pair naming. Four leave about a third of the symbols, whose contexts mostly fit
# into a window of 20 words; windows into which none fits are named as a whole.
PAIR_ROUNDS = 4

_FAR = 1 << 40


def recompress(first: np.ndarray, words: np.ndarray, rounds: int = PAIR_ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name runs of equal words, then pairs of neighbours, round after round.

    A name is a hash of what it stands for, so the same content has the same name in every
    document and task. In each round the bit of a name's hash puts it on the left or right
    side, and a left symbol followed by a right one becomes their pair. Returns the
    remaining symbols with the first and last word on which each of them depends: equal
    words there always give an equal symbol, whatever stands around them.
    """
    count = len(words)
    opens = np.zeros(count + 1, bool)
    opens[first] = True
    starts = np.flatnonzero((np.append(True, words[1:] != words[:-1]) | opens[:count])[:count])
    length = np.diff(np.append(starts, count))
    symbols = mix(words[starts] + length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    low, high, opening = starts - 1, starts + length, opens[starts]
    for k in range(rounds):
        right = (mix(symbols + np.uint64(k)) >> np.uint64(13)) & np.uint64(1) == 1
        closing = np.append(opening[1:], True)
        joined = ~right & ~closing & np.append(right[1:], False)
        swallowed = np.append(False, joined[:-1])[: len(symbols)]
        # A pair depends on both parts; a symbol that stays alone also on the neighbour that left it so.
        new_high = np.where(right, high, np.where(closing, high + 1, np.maximum(high, np.append(high[1:], _FAR)[: len(high)])))
        alone = right & ~swallowed
        new_low = np.where(alone, np.where(opening, low - 1, np.minimum(low, np.append(-_FAR, low[:-1])[: len(low)])), low)
        pairs = np.flatnonzero(joined)
        named = symbols.copy()
        named[pairs] = mix(symbols[pairs] * np.uint64(0xBF58476D1CE4E5B9) + symbols[pairs + 1])
        rest = ~swallowed
        symbols, low, high, opening = named[rest], new_low[rest], new_high[rest], opening[rest]
    return symbols, low, high


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """The words at which a window of ``size`` words inside one document begins."""
    fits = np.diff(first) >= size
    inside = np.zeros(first[-1] + 1, np.int8)
    np.add.at(inside, first[:-1][fits], 1)
    np.add.at(inside, first[1:][fits] - size + 1, -1)
    return np.flatnonzero(np.cumsum(inside[:-1]))


def window_symbols(first: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and symbol of every window of ``size`` words inside one document.

    The symbol is the greatest of those that depend on words of the window only, so equal
    windows have the same. A window without any (inside a long run, say) is its own symbol.
    """
    start = window_starts(first, size)
    if not len(start):
        return start, words[:0], words[:0]
    hashes = windows(words, size)
    symbols, low, high = recompress(first, words)
    usable = (low >= 0) & (high < len(words)) & (high - low < size)
    symbols, low, high = symbols[usable], low[usable], high[usable]
    # Short symbols recur by chance, so each is told apart by all the words on which it depends.
    symbols = mix(symbols + ranges(words, low, high + 1))
    value, span = np.zeros(len(words), np.uint64), np.full(len(words), size)
    # Among symbols that depend on words from the same one on, the one with the shortest reach counts.
    value[low[::-1]], span[low[::-1]] = symbols[::-1], (high - low)[::-1]
    best = np.zeros(len(hashes), np.uint64)
    for offset in range(size):
        part = slice(offset, offset + len(hashes))
        np.maximum(best, np.where(span[part] < size - offset, value[part], np.uint64(0)), out=best)
    best = np.where(best == 0, hashes, best)
    return start, hashes[start], best[start]


def _symbols(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], lower=False)
            start, window, symbol = window_symbols(words.first, words.hash, size)
            # Windows next to each other mostly share one occurrence of a symbol, which counts once.
            changes = np.append(True, (symbol[1:] != symbol[:-1]) | (np.diff(start) > 1))[: len(symbol)]
            names, counts = np.unique(symbol[changes], return_counts=True)
            ordered = np.sort(window)
            equal = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            again = np.isin(names, symbol[np.isin(window, equal)])
            yield pa.record_batch([longs(names), pa.array(np.where(again, 2, counts))], ["symbol", "n"])

    return run


def _candidates(size: int, symbols: Broadcast):
    """Windows whose symbol may occur more than once, with their least document and count in a slice of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], lower=False)
            start, window, symbol = window_symbols(words.first, words.hash, size)
            found = passes(symbols.value, symbol)
            docs = np.asarray(batch["doc"])[np.searchsorted(words.first, start[found], side="right") - 1]
            window = window[found]
            order = np.argsort(window)
            first = np.flatnonzero(np.append(True, np.diff(window[order]) != 0)[: len(order)])
            least = np.minimum.reduceat(docs[order], first) if len(first) else docs
            yield pa.record_batch([longs(window[order][first]), pa.array(least), pa.array(np.diff(first, append=len(order)))], ["window", "doc", "n"])

    return run


def _places(size: int, repeated: Broadcast):
    """Where the windows stand that may occur more than once; ``again`` marks those found earlier in the same text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], lower=False)
            start = window_starts(words.first, size)
            window = windows(words.hash, size)[start] if len(start) else words.hash[:0]
            found = passes(repeated.value, window)
            start, window = start[found], window[found]
            row = np.searchsorted(words.first, start, side="right") - 1
            place = (np.asarray(batch["version"])[row] << 32) + start - words.first[row]
            again = np.ones(len(row), bool)
            again[np.unique(window + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]] = False
            yield pa.record_batch([longs(window), batch["doc"].take(pa.array(row)), pa.array(place), pa.array(again)], ["window", "doc", "place", "again"])

    return run


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], lower=False)
            removed, texts = [], batch["text"].to_pylist()
            for k, starts in enumerate(batch["starts"]):
                a, b = words.first[k], words.first[k + 1]
                if not starts.is_valid or a == b:
                    removed.append(0)
                    continue
                gone = np.zeros(b - a + 1, np.int32)
                starts = starts.values.to_numpy()
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + size, -1)
                gone = np.cumsum(gone[:-1]) > 0
                removed.append(int(gone.sum()))
                text = texts[k].encode()
                begin = words.start[a:b] - words.start[a] + len(text) - len(text.lstrip(b" \t\n\x0b\x0c\r"))
                edges = np.append(begin, len(text))
                pieces = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
                kept = b"".join(text[edges[x] : edges[y]] for x, y in zip(pieces[::2], pieces[1::2]))
                texts[k] = (text[: begin[0]] + kept).decode()
            others = [name for name in batch.schema.names if name == "others"]
            yield pa.record_batch([batch["doc"], pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(texts, pa.string()), *map(batch.column, others)],
                                  ["doc_id", "n_words", "n_removed", "kept_text", *others])

    return run


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 20, others: Sequence[str] = ()) -> DataFrame:
    """Texts without the passages of ``size`` or more words that occur earlier.

    Texts are split at ASCII white space. A window is ``size`` consecutive words of one
    document; every word inside a window whose words also start earlier (in a document
    with a smaller id, or further up in the same one) is removed, with the space after it.
    All windows are judged on the texts as they came in. Equal 64-bit hashes of a window
    count as equal words. Returns per input row ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, which is the whole text where nothing was removed. The columns named in
    ``others`` are handed on in a struct of that name.

    A null text has no words and stays null. Rows with a null id are left as they are and
    do not make others repeats. Exact copies of a row count as that row, and several texts
    under one id are not earlier than one another.

    Only windows whose symbol occurs more than once in the corpus are counted, and only
    places of windows that do occur more than once are compared with the earliest document
    that has them. Filters of fixed size carry symbols and windows to the workers; what passes
    by chance is told apart by the count and the join. Counts are added up before any exchange, and the
    places of a passage that many documents share are dealt out over several tasks.
    """
    checkpoint_root(docs.sparkSession)
    carried = [F.struct(*others).alias("others")] if others else []
    docs = docs.select(
        F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"),
        F.coalesce(F.crc32(text_column) % 65536, F.lit(0)).alias("version"), *carried,
    )
    named = docs.where("doc IS NOT NULL")
    symbols = named.select("text").mapInArrow(_symbols(size), "symbol long, n long")
    repeated = symbols.groupBy("symbol").agg(F.sum("n").alias("n")).where("n > 1").select("symbol")
    share = docs.sparkSession.sparkContext.broadcast
    found = named.select("doc", "text").mapInArrow(_candidates(size, share(key_filter(repeated))), "window long, doc long, n long")
    earliest = found.groupBy("window").agg(F.min("doc").alias("earliest"), F.sum("n").alias("n")).where("n > 1").checkpoint()
    places = named.select("doc", "text", "version").mapInArrow(
        _places(size, share(key_filter(earliest.select("window")))), "window long, doc long, place long, again boolean"
    )
    starts = (
        join_counted(places, earliest, ["window"], "doc")
        .where("doc != earliest OR again")
        .groupBy("doc", F.shiftright("place", 32).alias("version"))
        .agg(F.collect_set(F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")).alias("starts"))
    )
    joined = docs.join(starts, ["doc", "version"], "left").drop("version")
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_text string")
    return joined.mapInArrow(_cut(size), StructType([*schema, *(field for field in joined.schema if field.name == "others")]))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words earlier passages of 20 words cover and a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    kept = F.array_remove(F.split(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256"))
