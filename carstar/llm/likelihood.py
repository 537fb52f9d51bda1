"""How likely a text is, summed over every way to cut its words into vocabulary pieces.

The pieces come from an existing vocabulary. Its ranks give first weights (a piece's weight falls
as one over its rank); one round of expectation-maximisation over the training documents then
turns them into probabilities. A word's probability is the sum over all its segmentations, found
by a forward recursion over the piece lattice in log space. A text's is the product over its words
and one end.

A text's words are scored once for the whole corpus, not once per document. Words, with their
counts, form a table. The most frequent ones (at most ``FREQUENT_WORDS``) are sent to every task;
documents look up the rest in a join, so no key of that join is frequent. The word counts also
give a plain word model with add-one smoothing to compare with.

Null and empty texts consist of the end alone. Characters outside the vocabulary are spelt as
bytes. Repeated rows are scored, and counted, each. Without training documents every count is 0.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carstar.llm.frames import most_common
from carstar.llm.tokens import SPACE, default_model
from carstar.llm.words import SPACED, find_words, slabs
from carstar.session import checkpoint_dir
from carstar.sources.tables import read_table

FREQUENT_WORDS = 100_000


class PieceLattice:
    """Piece log-probabilities, and recursions over all segmentations of a word."""

    def __init__(self, logs: dict[str, float]):
        self.logs = logs

    @cached_property
    def _trie(self) -> ahocorasick.Automaton:
        trie = ahocorasick.Automaton()
        for piece, log in self.logs.items():
            trie.add_word(piece, (len(piece), piece, log))
        trie.make_automaton()
        return trie

    def _edges(self, word: str) -> list[tuple[int, int, str | None, float]]:
        """Start, end, piece and log-probability of all pieces in the word, by their end."""
        text = SPACE + word
        found = [(end + 1 - size, end + 1, piece, log) for end, (size, piece, log) in self._trie.iter(text)]
        if not self.logs.keys() >= set(text):  # characters without a piece are spelt as bytes
            found += [
                (at, at + 1, None, sum(self.logs[f"<0x{b:02X}>"] for b in character.encode("utf-8", "replace")))
                for at, character in enumerate(text) if character not in self.logs
            ]
            found.sort(key=lambda edge: edge[1])
        return found

    def forward(self, edges: list) -> list[float]:
        """Log-probability of each beginning of the word, over all its segmentations."""
        total = [0.0] + [-math.inf] * edges[-1][1]
        for start, end, _, log in edges:
            low, high = total[start] + log, total[end]
            if low > high:
                low, high = high, low
            total[end] = high + math.log1p(math.exp(low - high))
        return total

    def log_probability(self, word: str) -> float:
        return self.forward(self._edges(word))[-1]

    def add_expected(self, word: str, weight: float, counts: dict[str, float]) -> None:
        """Adds how often each piece is expected in the word, times ``weight``."""
        edges = self._edges(word)
        before = self.forward(edges)
        after = [0.0] * len(before)  # probability of the rest, relative to the whole word's
        after[-1] = 1.0
        for start, end, piece, log in reversed(edges):
            if after[end]:
                share = math.exp(before[start] + log - before[end]) * after[end]
                after[start] += share
                if piece is not None:
                    counts[piece] += weight * share


def first_weights(model_file: str) -> dict[str, float]:
    """Log weights of a vocabulary's pieces by rank, and of its byte pieces below them."""
    pieces = SentencePieceProcessor(model_file=model_file)
    size = pieces.get_piece_size()
    logs = {}
    for i in range(size):
        if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)):
            logs[pieces.id_to_piece(i)] = -math.log(size if pieces.is_byte(i) else 2 + min(size, max(0.0, -pieces.get_score(i))))
    total = math.log(math.fsum(map(math.exp, logs.values())))
    return {piece: log - total for piece, log in logs.items()}


def word_counts(documents: DataFrame, training: Column) -> DataFrame:
    """Per word of any document: ``key``, ``word``, ``count`` in training documents, ``total``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = np.asarray(batch["training"])
            keys, words, counts = [], [], []
            for slab in slabs(batch["text"], 8 << 20):
                found = find_words(slab, SPACED)
                key, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
                weight = np.repeat(chosen[slab.first : slab.first + len(slab)], np.diff(found.of_text))
                raw = slab.data.tobytes()
                keys.append(key.view(np.int64))
                words += [raw[a:b].lower() for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist(), strict=True)]
                counts.append(np.stack([np.bincount(which, weight, len(key)), np.bincount(which, minlength=len(key))]).astype(np.int64))
            both = np.concatenate(counts, 1) if counts else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys) if keys else [], pa.int64()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(both[0]), pa.array(both[1])],
                names=["key", "word", "count", "total"],
            )

    counted = documents.select(training.alias("training"), "text").mapInArrow(count, "key long, word string, count long, total long")
    return counted.groupBy("key").agg(F.min("word").alias("word"), F.sum("count").alias("count"), F.sum("total").alias("total"))


def fit_pieces(words: DataFrame, ends: int, model_file: str) -> tuple[dict[str, float], float]:
    """Log-probabilities of the pieces, and of the end, from the training counts in ``words``."""
    lattice = PieceLattice(first_weights(model_file))
    shared = words.sparkSession.sparkContext.broadcast(lattice)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, float] = defaultdict(float)
        for batch in batches:
            for word, count in zip(batch["word"].to_pylist(), batch["count"].to_pylist(), strict=True):
                shared.value.add_expected(word, count, counts)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.float64())], names=["piece", "expected"])

    expected = words.where("count > 0").select("word", "count").mapInArrow(expect, "piece string, expected double")
    found = {row[0]: row[1] for row in expected.groupBy("piece").agg(F.sum("expected")).collect()}
    smoothed = {piece: found.get(piece, 0.0) + 0.1 for piece in lattice.logs}
    total = math.fsum(smoothed.values()) + ends + 1
    return {piece: math.log(count / total) for piece, count in smoothed.items()}, math.log((ends + 1) / total)


def score_documents(documents: DataFrame, training: Column, model_file: str) -> DataFrame:
    """Per row: ``doc_id``, token counts, and log10 probabilities by words and by pieces."""
    checkpoint_dir(documents.sparkSession)
    context = documents.sparkSession.sparkContext
    words = word_counts(documents, training).checkpoint()
    ends = documents.where(training).count()
    counted = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    tokens, kinds = counted[0] + ends, counted[1] + (ends > 0)
    logs, end_log = fit_pieces(words, ends, model_file)
    lattice = context.broadcast(PieceLattice(logs))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lattice.value.log_probability(w) / math.log(10) for w in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["count"], batch["total"], pa.array(scores, pa.float64())], names=["key", "count", "total", "log"])

    weighed = words.select("key", "count", "total", "word").mapInArrow(weigh, "key long, count long, total long, log double").checkpoint()
    frequent = most_common(weighed, "total", FREQUENT_WORDS).select("key", "count", "log").toPandas().sort_values("key")
    table = context.broadcast((frequent["key"].to_numpy(), frequent["count"].to_numpy(), frequent["log"].to_numpy()))
    del frequent

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each text, and a row for each of its words that is not frequent."""
        keys, counts, logs = table.value
        names = ["row", "doc_id", "n_tokens", "n_known", "base", "log", "key", "times"]
        for batch in batches:
            rows = np.asarray(batch["row"])
            for slab in slabs(batch["text"]):
                found = find_words(slab, SPACED)
                hashes, n_words = found.hashes.view(np.int64), np.diff(found.of_text)
                text = np.repeat(np.arange(len(slab)), n_words)
                at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
                hit = keys[at] == hashes if len(keys) else np.zeros(0, bool)
                at, own = at[hit], text[hit]
                sums = [np.bincount(own, w, len(slab)).astype(float) for w in (counts[at] > 0, np.log10(counts[at] + 1.0), logs[at])]
                own_rows, nothing = rows[slab.first : slab.first + len(slab)], pa.nulls(len(slab), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own_rows), batch["doc_id"].slice(slab.first, len(slab)), pa.array(n_words + 1), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), nothing, nothing],
                    names=names,
                )
                rare = np.stack([text[~hit], hashes[~hit]], 1)
                rare, times = np.unique(rare, axis=0, return_counts=True) if len(rare) else (rare, np.zeros(0, np.int64))
                none, zero = pa.nulls(len(rare), pa.int64()), pa.nulls(len(rare), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(own_rows[rare[:, 0]]), none, none, none, zero, zero, pa.array(rare[:, 1]), pa.array(times)], names=names)

    entries = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        look_up, "row long, doc_id long, n_tokens long, n_known long, base double, log double, key long, times long"
    ).checkpoint()  # a repeated task could number rows in another order
    rare = entries.where("key is not null").select("row", "key", "times").join(weighed.select("key", "count", F.col("log").alias("word_log")), "key")
    sums = entries.where("key is null").drop("key", "times").union(
        rare.selectExpr("row", "cast(null as long)", "0L", "if(count > 0, times, 0L)", "times * log10(count + 1D)", "times * word_log")
    )
    end_known, end_base = int(ends > 0), math.log10(ends + 1)
    return sums.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "log")), F.max("doc_id").alias("doc_id")).select(
        "doc_id", "n_tokens", (F.col("n_known") + end_known).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + end_base - F.col("n_tokens") * math.log10(tokens + kinds + 1)).alias("base_score"),
        (F.col("log") + end_log / math.log(10)).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """One document in seven, by a checksum of the id, is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def likelihood_report(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's log10 probability under the word and the piece model."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_documents(documents, ~held_out(F.col("doc_id")), model_file or default_model())
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
