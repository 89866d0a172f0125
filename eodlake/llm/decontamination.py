"""Benchmark passages in documents: a prefix-filtered join on each passage's rarest word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.words import NON_ALPHANUMERIC, longs, slices, split_words
from eodlake.session import checkpoint_root
from eodlake.sources.tables import read_table

# Item windows that are sent to the workers at once; a longer list takes more passes.
BLOCK_WINDOWS = 500_000

_FOUND = "doc long, text string, n_words long, hits array<int>, items array<long>"


def _item_windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], NON_ALPHANUMERIC)
            lengths = np.diff(words.first)
            counts = np.where(lengths >= size, lengths - size + 1, (lengths > 0).astype(np.int64))
            row = np.repeat(np.arange(len(lengths)), counts)
            start = words.first[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            taken = np.minimum(lengths[row], size)
            ends = np.cumsum(np.append(0, taken), dtype=np.int32)
            index = np.repeat(start - ends[:-1], taken) + np.arange(ends[-1])
            yield pa.record_batch([batch["item"].take(pa.array(row)), pa.ListArray.from_arrays(ends, longs(words.hash[index]))], ["item", "words"])

    return run


def _word_counts(broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = broadcast.value
        total = np.zeros(len(known) + 1, np.int64)
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], NON_ALPHANUMERIC).hash
            place = np.minimum(np.searchsorted(known, words), len(known) - 1)
            total += np.bincount(np.where(known[place] == words, place, len(known)), minlength=len(total))
        yield pa.record_batch([longs(known), pa.array(total[:-1])], ["word", "n"])

    return run


def _search(broadcast):
    """Mark the document words inside occurrences of the windows of one block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, begin, offset, length, window_words, item_ends, items = broadcast.value
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], NON_ALPHANUMERIC)
            left = np.minimum(np.searchsorted(prefix, words.hash), len(prefix) - 1)
            at = np.flatnonzero(prefix[left] == words.hash)
            left = left[at]
            row = np.searchsorted(words.first, at, side="right") - 1
            # Every window whose rarest word this is, at the place where it would have to start.
            many = begin[left + 1] - begin[left]
            window = np.repeat(begin[left] - np.cumsum(many) + many, many) + np.arange(many.sum())
            start, row = np.repeat(at, many) - offset[window], np.repeat(row, many)
            bounded = (start >= words.first[row]) & (start + length[window] <= words.first[row + 1])
            start, row, window = start[bounded], row[bounded], window[bounded]
            for k in range(window_words.shape[1]):
                there = np.minimum(start + k, len(words.hash) - 1)
                same = (k >= length[window]) | (words.hash[there] == window_words[window, k])
                start, row, window = start[same], row[same], window[same]
            hit = np.zeros(len(words.hash) + 1, np.int32)
            np.add.at(hit, start, 1)
            np.add.at(hit, start + length[window], -1)
            hit = np.cumsum(hit[:-1]) > 0
            places, texts_items = [], []
            order = np.argsort(row, kind="stable")
            cuts = np.searchsorted(row[order], np.arange(batch.num_rows + 1))
            for k in range(batch.num_rows):
                a, b = words.first[k], words.first[k + 1]
                if cuts[k] == cuts[k + 1]:
                    places.append(batch["hits"][k].as_py())
                    texts_items.append(batch["items"][k].as_py())
                    continue
                own = window[order[cuts[k] : cuts[k + 1]]]
                ids = np.concatenate([items[item_ends[w] : item_ends[w + 1]] for w in np.unique(own)])
                places.append(np.union1d(np.flatnonzero(hit[a:b]), np.array(batch["hits"][k].as_py(), np.int64)))
                texts_items.append(np.union1d(ids, np.array(batch["items"][k].as_py(), np.int64)))
            yield pa.record_batch(
                [batch["doc"], batch["text"], pa.array(np.diff(words.first)), pa.array(places, pa.list_(pa.int32())), pa.array(texts_items, pa.list_(pa.int64()))],
                ["doc", "text", "n_words", "hits", "items"],
            )

    return run


def _block(rows: pa.Table, known: np.ndarray, counts: np.ndarray, size: int) -> tuple:
    """One block of windows as arrays, grouped by the hash of the rarest word of each."""
    lists = rows["words"].combine_chunks()
    ends = lists.offsets.to_numpy()
    length = np.diff(ends)
    table = np.zeros((len(length), size), np.uint64)
    inside = np.arange(size)[None, :] < length[:, None]
    table[inside] = lists.flatten().to_numpy().view(np.uint64)
    rarity = np.where(inside, counts[np.minimum(np.searchsorted(known, table), len(known) - 1)], np.iinfo(np.int64).max)
    offset = rarity.argmin(axis=1)
    rarest = table[np.arange(len(table)), offset]
    order = np.argsort(rarest, kind="stable")
    prefix, begin = np.unique(rarest[order], return_index=True)
    item_lists = rows["items"].combine_chunks().take(pa.array(order))
    return (prefix, np.append(begin, len(order)), offset[order], length[order], table[order],
            np.cumsum(np.append(0, item_lists.value_lengths().to_numpy())), item_lists.flatten().to_numpy())


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", size: int = 10, block: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Words of each document that lie inside a passage of a benchmark item.

    A-Z are folded; digits, letters and everything outside ASCII make words. A window is
    ``size`` consecutive words of an item, or the whole item if it has fewer. Returns per
    input row ``doc_id``, ``text``, ``n_words``, ``hits`` (places of the words inside any occurrence
    of a window, ascending) and ``items`` (ids of the items whose windows occur, ascending).

    Null texts have no words; items without any match nothing, and items with a null id
    mark words but aren't listed. Repeated rows are answered row by row. Words are compared
    by 64-bit hashes.

    As a window must occur whole, one word of it is a sufficient prefix: its rarest word in
    the documents. Only where that word occurs are the bounds of the document and then all
    words of the window compared. Items are searched in blocks of ``block`` windows, each
    small enough for every worker; the documents are never shuffled.
    """
    checkpoint_root(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    windows = (
        items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
        .mapInArrow(_item_windows(size), "item long, words array<long>")
        .groupBy("words").agg(F.collect_set("item").alias("items"))
        .withColumn("part", F.xxhash64("words")).checkpoint()
    )
    found = docs.select("doc", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<long>").alias("items"))
    blocks = max(1, -(-windows.count() // block))
    for k in range(blocks):
        rows = windows.where(F.pmod("part", F.lit(blocks)) == k).select("words", "items").toArrow()
        known = np.unique(rows["words"].combine_chunks().flatten().to_numpy().view(np.uint64)) if len(rows) else np.zeros(1, np.uint64)
        counts = docs.select("text").mapInArrow(_word_counts(context.broadcast(known)), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        counted = counts.toArrow() if len(rows) else None
        if not len(rows):
            empty = np.zeros(0, np.int64)
            arrays = known, np.zeros(2, np.int64), empty, empty, np.zeros((0, size), np.uint64), np.zeros(1, np.int64), empty
        else:
            total = np.zeros(len(known), np.int64)
            total[np.searchsorted(known, counted["word"].to_numpy().view(np.uint64))] = counted["n"].to_numpy()
            arrays = _block(rows, known, total, size)
        found = found.mapInArrow(_search(context.broadcast(arrays)), _FOUND)
    return found.withColumnRenamed("doc", "doc_id")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words benchmark passages of ten words cover, and of which items."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
