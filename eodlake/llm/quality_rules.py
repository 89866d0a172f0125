"""Quality rules whose limits follow each language and source, in built-in SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.session import checkpoint_root
from eodlake.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# For each measure, the spread that is taken for granted even where documents barely differ.
MEASURES = {"symbol_share": 0.1, "dup_line_share": 0.2, "repeat_share": 0.1, "capital_share": 0.1, "word_length": 1.0}

# A document is rejected beyond the upper quartile plus this many times the distance of the quartiles.
FENCE = 3.0

# A group's quartiles weigh as much as its documents, those of the level above as much as this many.
PRIOR_DOCS = 100


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of three words that the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

        def places(pairs: Column) -> Column:
            same = lambda x, k: F.get(pairs, k)["h"].eqNullSafe(x["h"])
            marked = F.transform(pairs, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["k"]))
            return F.sort_array(F.filter(marked, lambda k: k.isNotNull()))

        total = F.aggregate(
            _let(ordered, places),
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda a, k: F.struct((a["n"] + F.least(F.lit(3), k - a["last"])).alias("n"), k.alias("last")),
            lambda a: a["n"],
        )
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(0)

    def windows(w: Column) -> Column:
        hashes = F.transform(w, lambda x, k: F.xxhash64(x, F.get(w, k + 1), F.get(w, k + 2)))
        return _let(F.slice(hashes, 1, F.greatest(F.size(w) - 2, F.lit(0))), covered)

    return _let(words, windows)


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keys: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts and shares of each text that the rules look at; a null text counts as empty."""
    text = F.coalesce(text_column, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACE) != "")
    repeats = _let(lines, lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    sizes = _let(words, lambda w: F.struct(F.size(w).alias("words"), repeated_words(w).alias("again")))
    counted = docs.select(
        F.col(id_column).alias("doc_id"), F.struct(*keys).alias("origin"), sizes.alias("w"), repeats.alias("l"),
        F.length(_without(text, SPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(_without(text, CAPITALS))).alias("capitals"),
    )
    n_words, n_chars = F.greatest(F.col("w.words"), F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counted.select(
        "doc_id", "origin", F.col("w.words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.col("l.again").cast("long").alias("n_dup_lines"), F.col("w.again").cast("long").alias("n_repeat_words"),
        (F.col("n_symbols") / n_words).alias("symbol_share"), (F.col("l.again") / F.greatest(F.col("l.lines"), F.lit(1))).alias("dup_line_share"),
        (F.col("w.again") / n_words).alias("repeat_share"), (F.col("capitals") / n_chars).alias("capital_share"), (F.col("word_chars") / n_words).alias("word_length"),
    )


def _quartiles(measure: str) -> Column:
    """Lower and upper quartile from a sketch; null from one that has seen nothing."""
    found = F.struct(*(F.kll_sketch_get_quantile_double(measure, F.lit(rank)).alias(name) for name, rank in (("low", 0.25), ("high", 0.75))))
    return F.when(F.kll_sketch_get_n_double(measure) > 0, found)


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keys: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Whether each document passes fixed base rules and the limits of its language and source.

    The base rules ask for 50 words and that repeated three-word windows cover half of them at
    most. For the other measures (``MEASURES``) every group of documents that agree in ``keys``
    has its own limit. Quantile sketches of the groups are merged by the first key and then
    altogether; a small group's quartiles are drawn towards those of the level above.

    Returns per input row ``doc_id``, the counts, ``base_failed`` and ``kept``. Null texts fail for
    want of words; documents with a null key form groups of their own; repeated rows are
    judged alike. Only texts that pass the base rules shape the limits.
    """
    checkpoint_root(docs.sparkSession)
    found = measured(docs, id_column, text_column, keys).withColumn(
        "base_failed", (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    ).checkpoint()
    n = F.sum("n").alias("n")
    merged = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
    groups = found.where("NOT base_failed").groupBy("origin").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)).checkpoint()
    first = F.struct(F.col(f"origin.{keys[0]}").alias("key"))
    upper = groups.groupBy(first.alias("upper")).agg(n, *merged)
    overall = groups.agg(*merged).select(*(_quartiles(m).alias(m) for m in MEASURES)).first()

    def drawn(own: Column, above: Column) -> Column:
        return (own * F.col("n") + above * PRIOR_DOCS) / (F.col("n") + PRIOR_DOCS)

    def level(frame: DataFrame, name: str, above) -> DataFrame:
        """Quartiles of each group, drawn towards those that ``above`` gives for a measure."""
        own = {m: _quartiles(m) for m in MEASURES}
        return frame.select(name, *(F.struct(*(drawn(own[m][q], above(m, q)).alias(q) for q in ("low", "high"))).alias(f"{name}_{m}") for m in MEASURES))

    upper = level(upper, "upper", lambda m, q: F.lit(overall[m][q] if overall[m] else None))
    groups = groups.withColumn("upper", first).join(upper, "upper")
    limits = level(groups, "origin", lambda m, q: F.col(f"upper_{m}")[q]).select(
        "origin", *((F.col(f"origin_{m}.high") + FENCE * F.greatest(F.col(f"origin_{m}.high") - F.col(f"origin_{m}.low"), F.lit(spread))).alias(f"most_{m}") for m, spread in MEASURES.items())
    )
    passed = ~F.col("base_failed")
    for m in MEASURES:
        passed &= F.coalesce(F.col(m) <= F.col(f"most_{m}"), F.lit(True))
    return found.join(limits, "origin", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", passed.alias("kept")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by the limits of their language and source."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
