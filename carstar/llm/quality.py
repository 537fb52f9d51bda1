"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

A rule rejects a document when one of its measures (:data:`RULES`) lies above a cutoff. The
cutoffs are not set by hand. For each stratum (by default the language) all rules are tightened
together along one fixed path (:data:`PATH`), from lenient to strict. A step is accepted while an
exact binomial test on labelled documents rejects the claim that the rules, taken together, would
discard more than ``max_rejected`` of the good documents. Testing in that fixed order needs no
correction along the path; across strata the error level is divided by the number of strata
(Bonferroni). So with probability ``1 - error`` every stratum loses at most ``max_rejected`` of its
good documents to the rules.

With the default levels a stratum needs about 150 labelled good documents if it is the only one,
and about 220 beside three others. With fewer nothing can be proven, so it gets no cutoff and only
the fixed floor rejects documents there. Such strata take no share of the error level. A null stratum is a stratum of its own. A null text has no words.
Documents whose labels disagree or are null take no part in the tests. Repeated rows are judged
like any other row; an empty label table leaves only the fixed floor (:func:`fails_floor`).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.llm.words import SPACED, find_words, slabs, window_hashes
from carstar.sources.tables import read_table

WINDOW = 5

_bytes = np.arange(256)
_SYMBOL = np.isin(_bytes, np.frombuffer(b"#*$%&|<>", np.uint8))
_CHARACTER_START = (_bytes & 0xC0) != 0x80
_UPPER = (_bytes >= 0x41) & (_bytes <= 0x5A)
_IN_LINE = _bytes != 0x0A

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines")

#: Name of each rule, its numerator and its denominator. The rule looks at their ratio.
RULES = (
    ("symbols per word", "n_symbols", "n_words"),
    ("share of repeated words", "n_repeat_words", "n_words"),
    ("share of repeated lines", "n_dup_lines", "n_lines"),
    ("share of capitals", "n_upper", "word_chars"),
    ("characters per word", "word_chars", "n_words"),
)

#: Cutoffs of every rule (rows) at each step of the path (columns), strict to lenient. Halfway are
#: limits that are common for prose; the factor says how far a rule moves from there to either end.
#: Symbols move most: prose has next to none, so their limit is tight before the others bind.
PATH = np.round([
    limit * factor ** np.linspace(-1, 1, 41)
    for limit, factor in ((0.1, 10.0), (0.15, 3.0), (0.3, 3.0), (0.2, 5.0), (10.0, 1.8))
], 4)


def measure_texts(texts: pa.Array | pa.ChunkedArray) -> dict[str, np.ndarray]:
    """The :data:`MEASURES` of each text, over its whole length."""
    parts: dict[str, list[np.ndarray]] = defaultdict(list)
    for slab in slabs(texts):
        words = find_words(slab, SPACED, lower=False)
        lines = find_words(slab, _IN_LINE, lower=False)

        def count(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            total = np.zeros(len(flags) + 1, np.int64)
            np.cumsum(flags, out=total[1:])
            return total[bounds[1:]] - total[bounds[:-1]]

        n_words = np.diff(words.of_text)
        text_of_word = np.repeat(np.arange(len(slab), dtype=np.uint64), n_words)
        found = window_hashes(words.hashes, WINDOW)
        whole = text_of_word[: len(found)] == text_of_word[len(text_of_word) - len(found) :]
        at = np.flatnonzero(whole)
        _, group, size = np.unique(found[at] + text_of_word[at], return_inverse=True, return_counts=True)
        twice = at[size[group] > 1]
        steps = np.zeros(len(text_of_word) + 1, np.int64)
        np.add.at(steps, twice, 1)
        np.add.at(steps, twice + WINDOW, -1)
        worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        text_of_line = np.repeat(np.arange(len(slab), dtype=np.uint64), np.diff(lines.of_text))[worded]
        kinds = np.unique(np.stack([text_of_line, lines.hashes[worded]], 1), axis=0)[:, 0]
        n_lines = np.bincount(text_of_line.astype(np.int64), minlength=len(slab))
        parts["n_words"].append(n_words)
        parts["word_chars"].append(count(SPACED[slab.data] & _CHARACTER_START[slab.data], slab.bounds))
        parts["n_symbols"].append(count(_SYMBOL[slab.data], slab.bounds))
        parts["n_dup_lines"].append(n_lines - np.bincount(kinds.astype(np.int64), minlength=len(slab)))
        parts["n_repeat_words"].append(count(np.cumsum(steps)[:-1] > 0, words.of_text))
        parts["n_upper"].append(count(_UPPER[slab.data], slab.bounds))
        parts["n_lines"].append(n_lines)
    return {k: np.concatenate(parts[k]).astype(np.int64) if parts else np.zeros(0, np.int64) for k in MEASURES}


def fails_floor(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than 10 words, or more than a fifth of the words in repeated five-word windows."""
    return (measures["n_words"] < 10) | (100 * measures["n_repeat_words"] > 20 * measures["n_words"])


def _ratio(measures: dict[str, np.ndarray], over: str, under: str) -> np.ndarray:
    return measures[over] / np.maximum(measures[under], 1)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in log space."""
    log_terms = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    ]
    top = max(log_terms)
    return min(1.0, math.exp(top) * math.fsum(math.exp(t - top) for t in log_terms))


def accepted_cutoff(above: list[int], n: int, share: float, level: float) -> int | None:
    """The strictest accepted step; ``above[i]`` good documents exceed a cutoff of step ``i``."""
    best = None
    for i in range(len(above) - 1, -1, -1):
        if above[i] > n * share or binomial_tail(above[i], n, share) > level:
            break
        best = i
    return best


def fit_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_rejected: float = 0.02,
    error: float = 0.05,
) -> dict[tuple[str | None, str], float]:
    """Cutoffs by stratum and rule, from every labelled document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good). Only counts by stratum and step of the path
    reach the driver, so ``stratum`` must be a column of few values.
    """

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = measure_texts(batch["text"])
            kept = ~fails_floor(measures)
            exceeded = [np.searchsorted(cutoffs, _ratio(measures, over, under)) for cutoffs, (_, over, under) in zip(PATH, RULES, strict=True)]
            columns = [batch["doc_id"], batch["stratum"], pa.array(np.max(exceeded, 0).astype(np.int32))]  # steps that reject it
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(kept)) for c in columns], names=["doc_id", "stratum", "step"])

    good = (
        labels.where("doc_id is not null").groupBy("doc_id")
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .where("low = 1 and high = 1").select("doc_id")
    )
    measured = documents.select(F.col("doc_id").cast("long"), F.col(stratum).cast("string").alias("stratum"), "text").mapInArrow(steps, "doc_id long, stratum string, step int")
    histogram: dict = defaultdict(lambda: [0] * (PATH.shape[1] + 1))
    for row in measured.join(good, "doc_id").groupBy("stratum", "step").count().collect():
        histogram[row["stratum"]][row["step"]] += row["count"]
    provable = {value: by_step for value, by_step in histogram.items() if binomial_tail(0, sum(by_step), max_rejected) <= error}
    cutoffs = {}
    for value, by_step in provable.items():
        above = [sum(by_step[i + 1 :]) for i in range(PATH.shape[1])]
        best = accepted_cutoff(above, sum(by_step), max_rejected, error / len(provable))
        if best is not None:
            cutoffs |= {(value, name): float(limits[best]) for (name, _, _), limits in zip(RULES, PATH, strict=True)}
    return cutoffs


def passes_rules(measures: dict[str, np.ndarray], strata: list, cutoffs: dict[tuple[str | None, str], float]) -> np.ndarray:
    """Whether each document stays below every cutoff of its stratum."""
    kept = np.ones(len(strata), bool)
    for name, over, under in RULES:
        limit = np.array([cutoffs.get((s, name), math.inf) for s in strata], float)
        kept &= _ratio(measures, over, under) <= limit
    return kept


def judge_documents(documents: DataFrame, cutoffs: dict, stratum: str = "lang") -> DataFrame:
    """Per row: ``doc_id``, the measures, ``base_failed`` and ``kept``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = measure_texts(batch["text"])
            failed = fails_floor(measures)
            kept = ~failed & passes_rules(measures, batch["stratum"].to_pylist(), cutoffs)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(measures[k]) for k in MEASURES), pa.array(failed), pa.array(kept)],
                names=["doc_id", *MEASURES, "base_failed", "kept"],
            )

    schema = "doc_id long, " + ", ".join(f"{k} long" for k in MEASURES) + ", base_failed boolean, kept boolean"
    return documents.select(F.col("doc_id").cast("long"), F.col(stratum).cast("string").alias("stratum"), "text").mapInArrow(judge, schema)


def keep_good_documents(documents: DataFrame, cutoffs: dict, stratum: str = "lang") -> DataFrame:
    """The rows of ``documents`` that the floor and the rules keep, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = measure_texts(batch["text"])
            strata = [None if v is None else str(v) for v in batch[stratum].to_pylist()]
            yield batch.filter(pa.array(~fails_floor(measures) & passes_rules(measures, strata, cutoffs)))

    return documents.mapInArrow(keep, documents.schema)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs proven on the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    return judge_documents(documents, fit_cutoffs(documents, read_table(spark, data_dir, "labels")))
