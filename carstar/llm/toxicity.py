"""Toxic words found by a linear-chain conditional random field, and a score per document.

Training documents carry one label each, so token labels are derived first. Words, and word
beginnings of 4 to 6 bytes, that are far more common in toxic documents form a lexicon with
their log-odds. A few documents suffice to admit a word if a likelihood-ratio test rules out
chance, so the words of a rare language are learnt beside those of a common one. In toxic documents the words it covers count as toxic tokens; all other tokens
count as clean. A two-tag chain (clean, toxic) is fitted to these token labels. Its
forward-backward marginals give the probability that a word is toxic in its context, so a word
that clean documents also use weighs less. A logistic curve over the expected toxic words,
fitted to the document labels, turns the marginals into a score.

The model is fitted on at most ``max_labelled`` labelled documents, chosen by a hash of their
ids. Every word of every document is scored. Stretches of words outside the lexicon all look
alike to the chain, so they are crossed with a power of its transfer matrix instead of word by
word; the marginals are the same.

Scores depend on the text alone. Null and empty texts have no toxic word and get the score of
any such text. Labels that are null or contradict each other are left out. Without labels of
both kinds every score is 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.llm.words import ALPHANUMERIC, Slab, find_words, hash_ranges, mix, slabs
from carstar.sources.tables import read_table

MAX_LABELLED = 20_000
#: A lexicon entry occurs in so many toxic documents at least, with these log-odds. Chance alone
#: would give it a likelihood ratio of 15 once in 10,000 words.
LEAST_TOXIC, LEAST_ODDS, LEAST_RATIO = 3, 2.5, 15.0
TOXIC_FROM = 0.7

_BEGINNINGS = (4, 5, 6)
_REACH = 3  # words on either side of a lexicon word that training looks at
_FAR = 256  # neutral words after which the chain has forgotten what came before


def _keys(slab: Slab) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lexicon keys of each word (the word, then its beginnings), text bounds, byte ranges."""
    words = find_words(slab, ALPHANUMERIC)
    keys = [words.hashes]
    for size in _BEGINNINGS:
        short = hash_ranges(slab.data, words.starts, np.minimum(words.starts + size, words.ends))
        keys.append(mix(short + np.uint64(size)))
    return np.stack(keys, 1), words.of_text, words.starts, words.ends


@dataclass
class ToxicityModel:
    """Lexicon, chain weights and calibration."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    odds: np.ndarray = field(default_factory=lambda: np.zeros(0))
    emission: np.ndarray = field(default_factory=lambda: np.zeros(2))  # constant, weight of the log-odds
    transition: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    calibration: tuple[float, float] = (0.0, 0.0)

    def strengths(self, keys: np.ndarray) -> np.ndarray:
        """The highest log-odds among each word's keys; 0 outside the lexicon."""
        if not len(self.keys):
            return np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.odds[at], 0.0).max(1)

    def marginals(self, n_words: int, at: np.ndarray, strength: np.ndarray) -> np.ndarray:
        """P(toxic) of the lexicon words at positions ``at`` in a text of ``n_words`` words."""
        if not len(at):
            return np.zeros(0)
        powers = self._neutral_powers()
        move = np.exp(self.transition)
        emit = np.exp(np.stack([np.zeros(len(at)), self.emission[0] + self.emission[1] * strength], 1))
        gaps = np.minimum(np.diff(at, prepend=-1, append=n_words) - 1, _FAR)
        forward, backward = np.empty((len(at), 2)), np.empty((len(at), 2))
        state = np.exp([0.0, self.emission[0]])  # a first word outside the lexicon
        for i in range(len(at)):
            if i:
                state = (state @ powers[gaps[i]] @ move) * emit[i]
            else:
                state = (state @ powers[gaps[0] - 1] @ move) * emit[0] if gaps[0] else emit[0]
            state = state / state.sum()
            forward[i] = state
        state = powers[gaps[-1]] @ np.ones(2)
        for i in range(len(at) - 1, -1, -1):
            backward[i] = state / state.sum()
            state = powers[gaps[i]] @ move @ (emit[i] * backward[i])
        both = forward * backward
        return both[:, 1] / both.sum(1)

    def _neutral_powers(self) -> list[np.ndarray]:
        """Scaled powers of the transfer over one word outside the lexicon."""
        if not hasattr(self, "_powers"):
            step = np.exp(self.transition) * np.exp([0.0, self.emission[0]])
            powers = [np.eye(2)]
            for _ in range(_FAR):
                powers.append(powers[-1] @ step)
                powers[-1] /= powers[-1].max()
            self._powers = powers
        return self._powers

    def evidence(self, marginals: np.ndarray) -> float:
        """Log of the toxic words' weight: -log P(no word is toxic), kept finite."""
        return math.log(1e-4 - float(np.log1p(-np.minimum(marginals, 1 - 1e-9)).sum()))

    def score(self, marginals: np.ndarray) -> float:
        constant, slope = self.calibration
        return 1 / (1 + math.exp(-(constant + slope * self.evidence(marginals))))


def _fit_chain(model: ToxicityModel, texts: list[tuple[int, np.ndarray, np.ndarray, int]]) -> None:
    """Maximum likelihood of the token labels, by gradient ascent over windows of words."""
    size = 2 * _REACH + 1
    windows, tags = [np.zeros((1, size))], [np.zeros((1, size), int)]
    quiet = 1
    for n_words, at, strength, toxic in texts:
        quiet += n_words // size
        line = {int(p): float(s) for p, s in zip(at, strength, strict=True)}
        for p in at[:: max(1, len(at) // 8)].tolist():
            window = np.array([[line.get(q, 0.0) for q in range(p - _REACH, p + _REACH + 1)]])
            windows.append(window)
            tags.append((window > 0).astype(int) * toxic)
    x, y = np.concatenate(windows), np.concatenate(tags)
    weight = np.ones(len(x))
    weight[0] = quiet  # one window of words outside the lexicon stands for all of them
    weight /= weight.sum()
    theta, speed, scale = np.zeros(6), np.zeros(6), np.zeros(6)
    rows = np.arange(len(x))
    for step in range(1, 401):
        emission, transition = theta[:2], theta[2:].reshape(2, 2)
        toxic = emission[0] + emission[1] * x
        emit = np.exp(np.stack([np.zeros_like(toxic), toxic], 2))
        move = np.exp(transition)
        forward, backward = np.empty_like(emit), np.ones_like(emit)
        forward[:, 0] = emit[:, 0]
        for t in range(1, size):
            forward[:, t] = (forward[:, t - 1] @ move) * emit[:, t]
            forward[:, t] /= forward[:, t].sum(1, keepdims=True)
        for t in range(size - 2, -1, -1):
            backward[:, t] = (emit[:, t + 1] * backward[:, t + 1]) @ move.T
            backward[:, t] /= backward[:, t].sum(1, keepdims=True)
        both = forward * backward
        expected = both[:, :, 1] / both.sum(2)
        gradient = np.zeros(6)
        gradient[0] = weight @ (y - expected).sum(1)
        gradient[1] = weight @ ((y - expected) * x).sum(1)
        for t in range(1, size):
            pair = forward[:, t - 1, :, None] * move * (emit[:, t] * backward[:, t])[:, None, :]
            pair /= pair.sum((1, 2), keepdims=True)
            seen = np.zeros_like(pair)
            seen[rows, y[:, t - 1], y[:, t]] = 1
            gradient[2:] += ((seen - pair) * weight[:, None, None]).sum(0).ravel()
        gradient -= 1e-4 * theta
        speed = 0.9 * speed + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        theta = theta + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    model.emission, model.transition = theta[:2], theta[2:].reshape(2, 2)


def _fit_calibration(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature, by Newton steps with a small ridge."""
    x = np.stack([np.ones_like(evidence), evidence], 1)
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (toxic - p) - 0.01 * theta
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        theta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(theta[0]), float(theta[1])


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """A model of the labels (``doc_id``, ``toxic`` 0 or 1) that are not held out."""
    sample = (
        labels.where("doc_id is not null").where(~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where("toxic = most and toxic in (0, 1)").select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_labelled)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch["toxic"])
            for slab in slabs(batch["text"]):
                keys, of_text, _, _ = _keys(slab)
                label = toxic[slab.first : slab.first + len(slab)]
                own = [np.unique(keys[a:b]) for a, b in zip(of_text[:-1], of_text[1:], strict=True)]
                key, group = np.unique(np.concatenate(own), return_inverse=True)
                is_toxic = np.repeat(label, [len(k) for k in own])
                counts = [np.bincount(group, is_toxic == v, len(key)).astype(np.int64) for v in (1, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *map(pa.array, counts)], names=["key", "toxic", "clean"])

    size = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    model = ToxicityModel()
    if len(size) < 2:
        return model
    odds = F.log((F.col("toxic") + 0.5) / (size[1] + 1.0)) - F.log((F.col("clean") + 0.5) / (size[0] + 1.0))
    share = size[1] / (size[0] + size[1])  # of toxic documents among those with a word that says nothing
    expected = (F.col("toxic") + F.col("clean")) * share, (F.col("toxic") + F.col("clean")) * (1 - share)
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / expected[0]) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / expected[1])).otherwise(0.0))
    lexicon = (
        labelled.mapInArrow(count_keys, "key long, toxic long, clean long")
        .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= LEAST_TOXIC).where(ratio >= LEAST_RATIO).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
        .select("key", "odds").collect()
    )
    key = np.array([row["key"] for row in lexicon], np.int64).view(np.uint64)
    order = np.argsort(key)
    model.keys, model.odds = key[order], np.array([row["odds"] for row in lexicon], float)[order]

    def lexicon_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n, at, s) for _, n, at, s, _, _ in _lexicon_words(model, batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64())), pa.array([r[2] for r in rows], pa.list_(pa.float64())), batch["toxic"]],
                names=["n_words", "at", "strength", "toxic"],
            )

    found = labelled.mapInArrow(lexicon_words, "n_words long, at array<long>, strength array<double>, toxic int").collect()
    texts = [(r["n_words"], np.array(r["at"], np.int64), np.array(r["strength"], float), r["toxic"]) for r in found]
    _fit_chain(model, texts)
    evidence = np.array([model.evidence(model.marginals(n, at, s)) for n, at, s, _ in texts])
    model.calibration = _fit_calibration(evidence, np.array([t[3] for t in texts], float))
    return model


def _lexicon_words(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple]:
    """Per text: its row, number of words, and the lexicon words' positions, log-odds and byte ranges."""
    for slab in slabs(texts):
        keys, of_text, starts, ends = _keys(slab)
        strength = model.strengths(keys)
        hit = np.flatnonzero(strength > 0)
        bounds = np.searchsorted(hit, of_text)
        for i in range(len(slab)):
            own = hit[bounds[i] : bounds[i + 1]]
            yield (
                slab.first + i, int(of_text[i + 1] - of_text[i]), own - of_text[i], strength[own],
                starts[own] - slab.bounds[i], ends[own] - slab.bounds[i],
            )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: ``doc_id``, ``score`` and ``spans``, the byte ranges of words that are likely toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, spans = [], []
            for _, n, at, strength, starts, ends in _lexicon_words(model, batch["text"]):
                p = model.marginals(n, at, strength)
                scores.append(model.score(p))
                spans.append([{"start": int(a), "end": int(b)} for a, b, q in zip(starts, ends, p, strict=True) if q >= 0.5])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()), pa.array(spans, span)], names=["doc_id", "score", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, spans array<struct<start: long, end: long>>"
    )


def drop_toxic_documents(documents: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``documents`` that score below ``toxic_from``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = _lexicon_words(model, batch["text"])
            yield batch.filter(pa.array([model.score(model.marginals(n, at, s)) < toxic_from for _, n, at, s, _, _ in found], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "spans",
    )
