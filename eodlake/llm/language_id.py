"""Languages of web pages: the text, the declared language, the address and the host as evidence."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.url_filter import host_of
from eodlake.llm.words import slices, split_words
from eodlake.session import checkpoint_root
from eodlake.sources.tables import read_table

# Words are counted by this many hash values for each language.
FEATURES = 1 << 16

# The words of a text aren't independent: a longer text says as much as this many words.
TEXT_WORDS = 20

# Observations that the estimate of the level above is worth: for a host its suffix, for a suffix all pages.
PRIOR_PAGES = 20.0

_HIDDEN = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text"):
        words, languages = split_words(batch["text"]), np.array(batch["lang"].to_pylist())
        features, language = words.hash & np.uint64(FEATURES - 1), np.repeat(languages, np.diff(words.first))
        for name in np.unique(languages):
            totals.setdefault(str(name), np.zeros(FEATURES, np.int64))
            totals[str(name)] += np.bincount(features[language == name].astype(np.int64), minlength=FEATURES)
    for name, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "feature", "n"])


def text_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and, for each, the log probability of every hashed word.

    All rows of ``labelled`` (``text``, ``lang``) with a language are counted. The driver gets at most
    ``FEATURES`` rows for each language.
    """
    counted = labelled.where("lang IS NOT NULL").select("text", "lang").mapInArrow(_count, "lang string, feature long, n long")
    rows = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    names, place = np.unique(np.array(rows["lang"].to_pylist(), dtype=object).astype(str), return_inverse=True)
    counts = np.full((len(names), FEATURES), 0.5)
    counts[place, rows["feature"].to_numpy()] += rows["n"].to_numpy()
    return [str(name) for name in names], np.log(counts / counts.sum(axis=1, keepdims=True))


def _text_evidence(broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast.value
        for batch in slices(batches, "html"):
            texts = [html.unescape(_HIDDEN.sub(" ", page or "")) for page in batch["html"].to_pylist()]
            words = split_words(pa.array(texts, pa.string()))
            features, length = (words.hash & np.uint64(FEATURES - 1)).astype(np.int64), np.diff(words.first)
            sums = np.concatenate([np.zeros((len(model), 1)), np.cumsum(model[:, features], axis=1)], axis=1)
            evidence = (sums[:, words.first[1:]] - sums[:, words.first[:-1]]) * np.minimum(1, TEXT_WORDS / np.maximum(length, 1))
            ends = np.arange(0, evidence.size + 1, len(model), dtype=np.int32)
            yield pa.record_batch([batch["page_id"], batch["host"], batch["declared"], pa.ListArray.from_arrays(ends, evidence.T.ravel())],
                                  ["page_id", "host", "declared", "text"])

    return run


def _total(arrays: list[Column]) -> Column:
    total = arrays[0]
    for more in arrays[1:]:
        total = F.zip_with(total, more, lambda a, b: a + b)
    return total


def identify_languages(pages: DataFrame, labelled: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The most probable language of each page: ``page_id``, ``lang``, ``probability``, ``text_lang`` and ``declared``.

    Four kinds of evidence are added as log probabilities: the words of the visible text,
    under a model of the ``labelled`` texts; the language that the markup declares, by how
    often pages in each language declare it; and how frequent each language is on the page's
    host, smoothed by its address suffix, and that by all pages. The last two are counted over
    all pages by the language of their text alone (``text_lang``).

    A null page has no words, and a null url an empty host; both then rest on the other
    evidence. Ties go to the first language in alphabetical order. Repeated rows are
    judged row by row. Without labelled texts there are no languages, and ``lang`` is null.
    """
    checkpoint_root(pages.sparkSession)
    languages, model = text_model(labelled)
    declared = F.lower(F.regexp_extract(F.col(html_column), r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"), host_of(F.col(url_column)).alias("host"), F.coalesce(declared, F.lit("")).alias("declared"), F.col(html_column).alias("html")
    )
    if not languages:
        nothing = F.lit(None).cast("string")
        return pages.select("page_id", nothing.alias("lang"), nothing.cast("double").alias("probability"), nothing.alias("text_lang"), "declared")
    names = F.array(*map(F.lit, languages))

    def best(values: Column) -> Column:
        return F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))

    found = pages.mapInArrow(_text_evidence(pages.sparkSession.sparkContext.broadcast(model)), "page_id long, host string, declared string, text array<double>")
    found = found.withColumn("text_lang", best(F.col("text"))).withColumn("suffix", F.substring_index("host", ".", -1)).checkpoint()

    counts = found.groupBy("host", "suffix", "declared", "text_lang").agg(F.count("*").alias("n")).checkpoint()
    each = [F.sum(F.when(F.col("text_lang") == name, F.col("n")).otherwise(0)).cast("double") for name in languages]
    overall = [x or 0.0 for x in counts.agg(*each).first()]
    total = sum(overall)
    shares = F.array(*(F.lit((x + 1) / (total + len(languages))) for x in overall))

    def smoothed(frame: DataFrame, above: Column, name: str) -> DataFrame:
        own = F.aggregate("counts", F.lit(0.0), lambda a, b: a + b)
        return frame.withColumn(name, F.zip_with("counts", above, lambda n, p: (n + PRIOR_PAGES * p) / (own + PRIOR_PAGES)))

    suffixes = smoothed(counts.groupBy("suffix").agg(F.array(*each).alias("counts")), shares, "above").select("suffix", "above")
    hosts = smoothed(counts.groupBy("host", "suffix").agg(F.array(*each).alias("counts")).join(suffixes, "suffix"), F.col("above"), "host_share").select("host", "host_share")
    known = F.array(*(F.lit(x) for x in overall))
    declarations = counts.groupBy("declared").agg(F.array(*each).alias("counts")).select(
        "declared", F.zip_with("counts", known, lambda n, of: (n + 0.1) / (of + 1)).alias("declared_share")
    )
    logs = lambda column: F.transform(column, lambda p: F.log(p))
    joined = found.join(hosts, "host").join(declarations, "declared").withColumn("all", _total([F.col("text"), logs("host_share"), logs("declared_share")]))
    top = F.array_max("all")
    return joined.select(
        "page_id", best(F.col("all")).alias("lang"), (1 / F.aggregate("all", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("probability"), "text_lang", "declared"
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all pages, by a text model of all documents."""
    return identify_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))
