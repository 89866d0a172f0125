"""Token counts under a unigram vocabulary: a Viterbi pass that only carries score and count."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.words import slices
from eodlake.sources.tables import read_table

SPACE = "▁"

# A character without a piece scores this much less than the worst piece, and counts as its bytes.
UNKNOWN_PENALTY = 10

# Words whose count a task remembers; beyond this it starts afresh.
REMEMBERED = 1_000_000

# Longer words, mostly texts without spaces, hardly recur and are counted each time.
LONGEST_REMEMBERED = 50


def read_vocabulary(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[str, int]]:
    """Pieces of a vocabulary file and their scores, read once where the job starts.

    A piece's score follows Zipf's law: the logarithm of its rank, in thousandths. Whole numbers
    add up exactly, so ties between segmentations are the same wherever a word stands.
    ``TOKENIZER_DIR`` names the usual folder.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return [(model.id_to_piece(k), -round(1000 * math.log(k + 2))) for k in range(model.get_piece_size())]


class Counter(dict):
    """Token counts of words, each computed when it is first asked for."""

    def __init__(self, vocabulary: list[tuple[str, int]]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.kept = max(len(piece) for piece, _ in vocabulary) + 1
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        # No piece has a space behind another character, so a text can be cut there.
        crossing = any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary)
        self.cut = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def __missing__(self, word: str) -> int:
        """The number of tokens on the best path; of equal paths, the one whose last piece is longest.

        A piece reaches back no further than the longest one, so only that many scores are kept.
        """
        scores, counts, size = [0] * self.kept, [0] * self.kept, self.kept
        pieces = self.matches.iter(word)  # by their end, the longest first
        end, piece = next(pieces, (-1, None))
        for last, character in enumerate(word):
            best, count, length = -math.inf, 0, 0
            while end == last:
                length, score = piece
                total = scores[(last + 1 - length) % size] + score
                if total > best:
                    best, count = total, counts[(last + 1 - length) % size] + 1
                end, piece = next(pieces, (-1, None))
            if length != 1 and scores[last % size] + self.unknown > best:
                best, count = scores[last % size] + self.unknown, counts[last % size] + len(character.encode())
            scores[(last + 1) % size], counts[(last + 1) % size] = best, count
        result = counts[len(word) % size]
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = result
        return result

    def count(self, text: str) -> int:
        words = self.cut.finditer(SPACE + text.replace(" ", SPACE)) if text else ()
        return sum(self[word[0]] for word in words)


_counters: dict = {}


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, int]], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each text under the most likely segmentation into pieces.

    A space is written as the vocabulary's space mark, and one stands before each text that
    isn't empty. Characters without a piece count as their UTF-8 bytes. An empty or null text
    has no tokens; repeated rows are counted row by row. Nothing is shuffled.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if _counters.get("of") != broadcast.value:
            _counters.update({"of": broadcast.value, "counter": Counter(broadcast.value)})
        counter = _counters["counter"]
        for batch in slices(batches, "text"):
            counts = [counter.count(text or "") for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(run, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, tables_dir, "documents"), read_vocabulary())
