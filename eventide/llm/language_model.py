"""Probability of texts under word counts and a hidden Markov model of word endings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import BATCH_CHARS, from_texts, stored, text_batches
from eventide.llm.hidden_markov import HiddenMarkov
from eventide.llm.words import hashed_words
from eventide.session import read_table

#: Words fall into this many classes by their last `ENDING` bytes; the end of a text is a class of its own.
CLASSES, ENDING, STATES = 1024, 3, 6
#: Words with at least this share of all tokens are looked up in memory. There are at most 100,000 of them.
FREQUENT = 1e-5
#: The states are trained until a pass gains less than this in log10 probability per token.
SETTLED = 1e-6


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, and the classes of all words with an end after each text; then the lengths of the latter."""
    hashes, counts, endings = hashed_words(texts, ENDING)
    classes = (endings % np.uint64(CLASSES)).astype(np.int64)
    return hashes, np.insert(classes, np.cumsum(counts), CLASSES), counts + 1


def _counted_words(texts: DataFrame) -> DataFrame:
    """How often each word (`word` is its hash, `class` its class) stands in the column `text`."""

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in text_batches(frames, 16 * BATCH_CHARS):
            hashes, _, endings = hashed_words(rows["text"].tolist(), ENDING)
            words, first, times = np.unique(hashes, return_index=True, return_counts=True)
            classes = (endings[first] % np.uint64(CLASSES)).astype(np.int32)
            yield pd.DataFrame({"word": words.view(np.int64), "class": classes, "n": times})

    parts = texts.select("text").mapInPandas(count, "word bigint, class int, n bigint")
    return parts.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


def _encoded(texts: DataFrame) -> DataFrame:
    """The classes of the words of many texts in a row, and the texts' lengths, as bytes."""

    def encode(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in text_batches(frames, 16 * BATCH_CHARS):
            _, classes, lengths = _sequences(rows["text"].tolist())
            yield pd.DataFrame({"classes": [classes.astype(np.uint16).tobytes()], "lengths": [lengths.astype(np.int64).tobytes()]})

    return texts.select("text").mapInPandas(encode, "classes binary, lengths binary")


def _trained(model: HiddenMarkov, encoded: DataFrame) -> tuple[HiddenMarkov, float]:
    """One Baum-Welch step, and the log10 probability of all texts before it.

    Each partition sends its summed counts, whose number doesn't depend on the texts.
    """

    def expect(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        likelihood, total = 0.0, np.zeros(STATES + STATES**2 + STATES * (CLASSES + 1))
        for frame in frames:
            for classes, lengths in frame.itertuples(index=False):
                own, counts = model.expectation(np.frombuffer(classes, np.uint16).astype(np.int64), np.frombuffer(lengths, np.int64))
                likelihood, total = likelihood + own, total + counts
        yield pd.DataFrame({"counts": [[*total.tolist(), likelihood]]})

    parts = encoded.mapInPandas(expect, "counts array<double>").select(F.posexplode("counts"))
    counts = np.zeros(STATES + STATES**2 + STATES * (CLASSES + 1) + 1)
    for row in parts.groupBy("pos").agg(F.sum("col").alias("n")).collect():
        counts[row["pos"]] = row["n"]
    return HiddenMarkov.from_counts(counts[:-1], STATES, CLASSES + 1), float(counts[-1])


def _settled(encoded: DataFrame, tokens: int) -> HiddenMarkov:
    """States trained on all texts, in every pass, until the texts' probability no longer grows."""
    states, before = _trained(HiddenMarkov.random(STATES, CLASSES + 1), encoded)
    while True:
        states, now = _trained(states, encoded)
        if now - before <= SETTLED * tokens:
            return states
        before = now


@dataclass
class TextModel:
    """Word counts (a table), their totals, and the state model. `log_classes` turns counts into shares of a class."""

    words: DataFrame
    frequent: np.ndarray
    frequent_logs: np.ndarray
    texts: int
    tokens: int
    distinct: int
    log_classes: np.ndarray
    states: HiddenMarkov

    @classmethod
    def fit(cls, docs: DataFrame) -> TextModel:
        """Learn from all rows of `docs` (columns `doc_id` and `text`); NULL texts are empty ones."""
        words = stored(_counted_words(docs), "word-counts")
        n_texts = docs.count()
        n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        tokens = n + n_texts
        top = words.where(F.col("n") >= max(2.0, FREQUENT * tokens)).select("word", "n").toPandas().sort_values("word")
        masses = np.full(CLASSES + 1, 0.5)
        for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
            masses[row["class"]] += row["n"] + 0.5 * row["words"]
        masses[CLASSES] = n_texts + 0.5

        states = _settled(stored(_encoded(docs), "word-classes"), tokens)
        logs = np.log10(states.typical) - np.log10(masses)
        return cls(words, top["word"].to_numpy(), np.log10(top["n"].to_numpy() + 0.5), n_texts, tokens, distinct + (n_texts > 0), logs, states)

    def score(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """Known words and log10 probabilities of each text, beside the columns `keep`.

        `base_score` takes tokens as independent. `score` is the probability that the states emit the classes of the
        words, by exact forward recursion, times each word's share of its class. Unknown words count as one more word
        of their class. Rows map one to one; a NULL text is an empty one.
        """
        frequent, logs, end = self.frequent, self.frequent_logs, np.log10(self.texts + 0.5)
        states, log_classes, has_end = self.states, self.log_classes, int(self.texts > 0)

        def look_up(texts: list[str]) -> pd.DataFrame:
            hashes, classes, lengths = _sequences(texts)
            chain = states.log10_likelihoods(classes, lengths)
            chain += np.add.reduceat(log_classes[classes], np.cumsum(lengths) - lengths)
            owner = np.repeat(np.arange(len(texts)), lengths - 1)
            words = hashes.view(np.int64)
            found, gains = np.zeros(len(words), bool), np.zeros(len(words))
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
                found, gains = frequent[at] == words, logs[at]
            known = np.bincount(owner[found], minlength=len(texts)) + has_end
            sums = np.bincount(owner[found], gains[found], len(texts)) + end
            rare = np.split(words[~found], np.cumsum(np.bincount(owner[~found], minlength=len(texts)))[:-1])
            return pd.DataFrame({"n_tokens": lengths, "known": known, "sums": sums, "chain": chain, "rare": rare})

        schema = "n_tokens bigint, known bigint, sums double, chain double, rare array<bigint>"
        found = docs.select(F.monotonically_increasing_id().alias("row"), *keep, from_texts(lambda: look_up, schema, 4 * BATCH_CHARS).alias("found"))
        rows = stored(found.select("row", *keep, "found.*"), "scored-rows")
        rare = rows.select("row", F.explode("rare").alias("word")).join(self.words.select("word", "n"), "word")
        more = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 0.5) - np.log10(0.5)).alias("gain"))
        joined = rows.withColumn("unseen", F.size("rare")).drop("rare").join(more, "row", "left")
        sums = F.col("sums") + F.col("unseen") * float(np.log10(0.5)) + F.coalesce("gain", F.lit(0.0))
        each = float(np.log10(self.tokens + 0.5 * (self.distinct + 1)))
        return joined.select(
            *keep, "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            F.lit(self.tokens).cast("bigint").alias("train_tokens"), (sums - F.col("n_tokens") * each).alias("base_score"),
            (sums + F.col("chain")).alias("score"),
        )


def document_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document, learned from four fifths of them; `held_out` marks the others."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_table(spark, tables, "documents").select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "text")
    return TextModel.fit(docs.where("NOT held_out")).score(docs, ["doc_id", "held_out"])
