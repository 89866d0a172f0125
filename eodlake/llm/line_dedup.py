"""Repeated lines: drop lines that several documents share, but for the first that has them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.joins import join_counted
from eodlake.llm.words import SPACES, byte_hashes, longs, lower_bytes, slices, text_bytes
from eodlake.session import checkpoint_root
from eodlake.sources.tables import read_table


def _line_keys(least_length: int):
    """Hash and size of every normalised line of ``least_length`` characters or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            data = lower_bytes(data)
            breaks = np.flatnonzero(data == 0x0A)
            # A line begins with its text or after a line feed, and ends before the next of either.
            begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
            row = np.repeat(np.arange(batch.num_rows), np.diff(np.searchsorted(breaks, offsets)) + 1)
            line = np.arange(len(row)) - np.searchsorted(row, row)
            end = np.append(begin[1:], len(data))
            solid = np.append(np.flatnonzero(~SPACES[data]), len(data))
            first, last = np.searchsorted(solid, begin), np.searchsorted(solid, end)
            filled = last > first
            begin, end = solid[first[filled]], solid[last[filled] - 1] + 1
            row, line = row[filled], line[filled]
            # Every byte but the second to last of a character counts one.
            characters = np.append(0, np.cumsum(data & 0xC0 != 0x80))
            long = characters[end] - characters[begin] >= least_length
            begin, end, row = begin[long], end[long], pa.array(row[long])
            yield pa.record_batch(
                [longs(byte_hashes(data, begin, end)), pa.array(end - begin), batch["doc"].take(row), batch["version"].take(row), pa.array(line[long], pa.int32())],
                ["key", "size", "doc", "version", "line"],
            )

    return run


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        counts, dropped, texts = [], [], batch["text"].to_pylist()
        for k, gone in enumerate(batch["lines"]):
            lines = (texts[k] or "").split("\n")
            counts.append(len(lines))
            dropped.append(len(gone) if gone.is_valid else 0)
            if gone.is_valid:
                stays = np.ones(len(lines), bool)
                stays[gone.values.to_numpy()] = False
                texts[k] = "\n".join(lines[at] for at in np.flatnonzero(stays))
        yield pa.record_batch(
            [batch["doc"], pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept_text"],
        )


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_length: int = 10, least_documents: int = 2
) -> DataFrame:
    """Texts without the lines that ``least_documents`` documents or more have, except in the first of them.

    Texts are split at line feeds. Lines count as equal if they are so without the ASCII
    white space around them and with A-Z folded; those of fewer than ``least_length`` characters then
    always stay. The document of least id keeps all its occurrences of a line. Returns per input row
    ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and ``kept_text``.

    A null or empty text is one empty line, and a null one stays null. Rows with a null id are left
    as they are and don't count as documents. Rows that repeat an id count as one document.
    Lines are compared by a 64-bit hash and their size.

    Only hashes are exploded and shuffled, and a line that every document has is counted before the
    exchange and dealt out over many tasks afterwards.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("version"))
    lines = docs.where("doc IS NOT NULL").mapInArrow(_line_keys(least_length), "key long, size long, doc long, version long, line int")
    shared = (
        lines.groupBy("key", "size").agg(F.count_distinct("doc").alias("docs"), F.min("doc").alias("first"), F.count("doc").alias("n"))
        .where(F.col("docs") >= least_documents).select("key", "size", "first", "n").checkpoint()
    )
    gone = join_counted(lines, shared, ["key", "size"], "doc").where("doc != first")
    gone = gone.groupBy("doc", "version").agg(F.collect_set("line").alias("lines"))
    return docs.join(gone, ["doc", "version"], "left").drop("version").mapInArrow(_drop, "doc_id long, n_lines long, n_dropped long, kept_text string")


def texts_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has, how many other documents had before, and a digest of the rest."""
    found = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))
