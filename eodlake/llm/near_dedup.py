"""Near-duplicate documents: MinHash bands find candidates, whole shingle sets confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.components import components
from eodlake.llm.fixed_filter import key_filter, passes
from eodlake.llm.joins import join_counted
from eodlake.llm.words import longs, mix, slices, split_words, windows
from eodlake.session import checkpoint_root
from eodlake.sources.tables import read_table

# 32 bands of 4 minima: two sets of similarity 0.8 share no band once in 20 million pairs.
BANDS, ROWS = 32, 4

# A group of documents that share many bands has about this many hubs.
HUBS = 4

# Two sketches of one bit per minimum differ in (1 - similarity) / 2 of the bits on average:
# 12.8 of 128 at 0.8. Pairs beyond this many aren't compared: 2 in a billion of that similarity,
# far fewer than the bands miss.
MAX_DIFFERING_BITS = 36

# What documents are told apart by before their shingles are needed.
_MEMBER = ["doc", "size", "bits_1", "bits_2"]

_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _random.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive words; fewer words count as one shingle."""
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set."""
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(values), 2048):
        np.minimum(least, (_FACTORS * values[k : k + 2048] + _TERMS).min(axis=1), out=least)
    return least


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"])
            counts, keys, signatures = [], [], []
            for a, b in zip(words.first, words.first[1:]):
                shingles = shingle_set(words.hash[a:b], size)
                counts.append(len(shingles))
                keys.append(hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None)
                signatures.append(minima(shingles))
            least = np.array(signatures, np.uint64).reshape(-1, BANDS, ROWS)
            bands = np.arange(BANDS, dtype=np.uint64)[None, :]
            for k in range(ROWS):
                bands = mix(bands * np.uint64(0xBF58476D1CE4E5B9) + least[:, :, k])
            bits = np.packbits((mix(least) & np.uint64(1)).astype(bool).reshape(len(least), -1), axis=1).view(np.int64)
            yield pa.record_batch(
                [batch["doc"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bits[:, 0]), pa.array(bits[:, 1]),
                 pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), longs(bands.ravel()))],
                ["doc", "n_shingles", "set_key", "bits_1", "bits_2", "bands"],
            )

    return run


def _sets(size: int, wanted):
    """Shingle sets of the documents whose ids may be in a filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (batch.filter(pa.array(passes(wanted.value, np.asarray(batch["doc"]).view(np.uint64)))) for batch in batches)
        for batch in slices(chosen, "text"):
            words = split_words(batch["text"])
            sets = [shingle_set(words.hash[a:b], size) for a, b in zip(words.first, words.first[1:])]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.record_batch([batch["doc"], pa.ListArray.from_arrays(ends, longs(np.concatenate(sets)))], ["doc", "shingles"])

    return run


def _similar(left: str, right: str, percent: int) -> Column:
    """Whether two shingle sets have a Jaccard similarity of ``percent`` / 100 or more."""
    return F.size(F.array_intersect(left, right)) * (100 + percent) >= (F.size(left) + F.size(right)) * percent


def _alike(other: str, percent: int) -> Column:
    """Whether the sizes and sketches of two shingle sets leave the required similarity possible."""
    first, second = (F.bit_count(F.col(bits).bitwiseXOR(F.col(f"{other}.{bits}"))) for bits in ("bits_1", "bits_2"))
    sizes = F.col("size"), F.col(f"{other}.size")
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & (first + second <= MAX_DIFFERING_BITS)


def _in_several_groups(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of bands whose documents are not all linked yet, with each one's ``component`` and the ``main`` one of its band."""
    groups = components(links).withColumnRenamed("node", "doc")
    labelled = rows.select("band", *_MEMBER).join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc")).checkpoint()
    main = (
        labelled.groupBy("band", "component").agg(F.count("doc").alias("n"))
        .groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("n").alias("groups"), F.sum("n").alias("n"))
        .where("groups > 1").select("band", "main", "n").checkpoint()
    )
    return join_counted(labelled, main, ["band"], "doc").checkpoint()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    A-Z are folded and texts split at ASCII white space. Two documents are linked if the
    Jaccard similarity of their sets of ``shingle`` consecutive words is at least
    ``percent`` / 100; groups are the connected components of these links. A text of fewer
    words counts as one shingle; a null text or one without words has none and no links.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the least id of
    the group) and ``kept`` (whether this is the document with that id). Rows that repeat
    an id share its group; rows with a null id have no links and are kept.

    Documents with equal sets collapse to one before anything is compared, so a text copied
    millions of times costs one aggregated row. Inside a band's bucket every document is
    first compared with one hub, not with every other. Afterwards, those still outside of the bucket's
    largest group are compared with the members of that group and with one another, dealt out over many
    tasks; sizes and sketches settle most of these comparisons.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    sketches = docs.mapInArrow(
        _sketch(shingle), "doc long, n_shingles long, set_key binary, bits_1 long, bits_2 long, bands array<long>"
    ).checkpoint()
    usable = sketches.where("doc IS NOT NULL AND n_shingles > 0")
    first = usable.groupBy("set_key").agg(F.min("doc").alias("b"), F.count("doc").alias("n")).checkpoint()
    copies = join_counted(usable.select("set_key", F.col("doc").alias("a")), first.where("n > 1"), ["set_key"], "a").where("a != b").select("a", "b")
    buckets = (
        usable.join(first.select(F.col("b").alias("doc"), "set_key"), ["doc", "set_key"], "left_semi")
        .select("doc", F.col("n_shingles").alias("size"), "bits_1", "bits_2", F.posexplode("bands").alias("kind", "band"))
    )
    # The member of least scrambled id is the hub of a band, whatever the ids.
    hub = F.min(F.struct(F.xxhash64(F.col("kind") % HUBS, "doc").alias("rank"), *_MEMBER)).alias("hub")
    hubs = buckets.groupBy("band").agg(hub, F.count("doc").alias("n")).where("n > 1").checkpoint()
    shared = join_counted(buckets, hubs, ["band"], "doc").checkpoint()
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(shared.select("doc")))
    sets = docs.where("doc IS NOT NULL").mapInArrow(_sets(shingle, wanted), "doc long, shingles array<long>").dropDuplicates(["doc"]).checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        left, right = (sets.select(F.col("doc").alias(end), F.col("shingles").alias(f"of_{end}")) for end in ("a", "b"))
        return pairs.join(left, "a").join(right, "b").where(_similar("of_a", "of_b", percent)).select("a", "b").checkpoint()

    links = confirmed(shared.where(_alike("hub", percent)).select(F.col("doc").alias("a"), F.col("hub.doc").alias("b")))
    mixed = _in_several_groups(shared, links)
    family = mixed.select("main", "component", *_MEMBER).distinct().join(sets, "doc").checkpoint()
    sizes = family.groupBy("main").agg(F.count("doc").alias("n"))
    outside = family.where("component != main").join(sizes, "main").select("main", "n", F.struct("component", "shingles", *_MEMBER).alias("other")).checkpoint()
    once = (F.col("component") == F.col("main")) | (F.col("other.doc") < F.col("doc"))
    unlinked = (F.col("component") != F.col("other.component")) & once & _alike("other", percent)
    more = join_counted(family, outside, ["main"], "doc").where(unlinked & _similar("shingles", "other.shingles", percent))
    more = more.select(F.col("doc").alias("a"), F.col("other.doc").alias("b"))
    groups = components(links.union(more).union(copies))
    result = sketches.select("doc", "n_shingles").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    component = F.coalesce("component", "doc")
    return result.select(
        F.col("doc").alias("doc_id"), "n_shingles", component.alias("component_id"), F.col("doc").eqNullSafe(component).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4)
