"""Toxicity of texts by two Kneser-Ney language models, one per class."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import from_texts, stored, text_batches
from eventide.llm.words import mixed, word_hashes
from eventide.session import read_table

#: Labelled documents that the models are fitted on, at most, for each class.
PER_CLASS = 4_000
#: Words and word pairs that stand in a smaller share of the documents of either class have only counts that both
#: classes share, which favour neither.
RARE = 0.025
DISCOUNT = 0.75
#: The log ratio of a text of n distinct words is divided by (n + 5) to this power: few toxic words mark a long text.
LENGTH_POWER = 0.7


def _pairs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct words: index of the text, hash of the word, and that of the word before its first place.

    The first word of a text has 0 before it.
    """
    words, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    before = np.append(np.uint64(0), words[:-1])[: len(words)]
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0
    _, first = np.unique(mixed(words + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return owner[first], words[first].view(np.int64), before[first].view(np.int64)


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before.view(np.uint64) * np.uint64(3) + words.view(np.uint64)).view(np.int64)


class _Table:
    """Numbers by 64-bit key, with a default for keys that it lacks."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(keys)
        self.keys, self.values, self.default = keys[order], values[order], default

    def __call__(self, keys: np.ndarray, default: np.ndarray | None = None) -> np.ndarray:
        missing = self.default if default is None else default
        if not len(self.keys):
            return np.broadcast_to(missing, keys.shape)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], missing)


def _shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)


@dataclass
class ToxicityModel:
    """Log ratios of the toxic to the ordinary model: of words, of known pairs, and of leaving a word's known pairs."""

    words: _Table
    pairs: _Table
    leaving: _Table
    slope: float = 1.0
    middle: float = 0.0

    @classmethod
    def fit(cls, labelled: DataFrame) -> ToxicityModel:
        """Learn from columns `doc_id`, `text` and `toxic` (0 or 1) of at most `PER_CLASS` documents per class.

        Those with the smallest hashes of their ids are taken. Four fifths of them are counted; the others place the
        middle and the slope of the score. Rows with a NULL text or label are left out.
        """
        usable = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where("text IS NOT NULL AND toxic IN (0, 1)")
        order = F.xxhash64("doc_id")
        ids = [usable.where(F.col("toxic") == c).orderBy(order, "doc_id").select("doc_id").limit(PER_CLASS) for c in (0, 1)]
        chosen = usable.join(F.broadcast(ids[0].union(ids[1]).distinct()), "doc_id", "left_semi")
        chosen = stored(chosen.dropDuplicates(["text"]).withColumn("counted", F.pmod(order, F.lit(5)) > 0).repartition(16), "toxicity-sample")

        def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in text_batches(frames):
                owner, words, before = _pairs(rows["text"].tolist())
                toxic = rows["toxic"].to_numpy()[owner]
                yield pd.DataFrame({"before": before, "word": words, "toxic": toxic, "ordinary": 1 - toxic})

        counted = chosen.where("counted")
        texts = {r["toxic"]: r["count"] for r in counted.groupBy("toxic").count().collect()}
        frequent = (F.col("toxic") >= max(3, RARE * texts.get(1, 0))) | (F.col("ordinary") >= max(3, RARE * texts.get(0, 0)))
        sums = [F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")]
        schema = "before bigint, word bigint, toxic bigint, ordinary bigint"
        pairs = stored(counted.select("text", "toxic").mapInPandas(count, schema).groupBy("before", "word").agg(*sums), "word-pairs")
        words = pairs.groupBy("word").agg(*sums, F.count("*").alias("contexts")).where(frequent).toPandas()
        befores = pairs.groupBy(F.col("before").alias("word")).agg(*sums).where(frequent).toPandas()
        model = cls._from_counts(words, pairs.where(frequent).toPandas(), befores)
        model._calibrate(chosen.where("NOT counted"))
        return model

    @classmethod
    def _from_counts(cls, words: pd.DataFrame, pairs: pd.DataFrame, befores: pd.DataFrame) -> ToxicityModel:
        """Interpolated Kneser-Ney: what a class's discounted counts leave over goes to the next shorter history.

        The last one is shared by both classes: in how many different pairs a word is the second.
        """
        shared = words["contexts"].to_numpy() / max(words["contexts"].sum(), 1)
        word_logs, leaving_logs, pair_logs = [], [], []
        for name in ("toxic", "ordinary"):
            own = _shares(words[name].to_numpy(), words[name].sum())
            by_word = _Table(words["word"].to_numpy(), own + max(1 - own.sum(), 1e-9) * shared, 1.0)
            totals = _Table(befores["word"].to_numpy(), befores[name].to_numpy(), 0.0)
            share = _shares(pairs[name].to_numpy(), totals(pairs["before"].to_numpy()))
            used = pd.Series(share).groupby(pairs["before"].to_numpy()).sum()
            left = _Table(used.index.to_numpy(np.int64), np.maximum(1 - used.to_numpy(float), 1e-9), 1.0)
            word_logs.append(np.log(by_word.values))
            leaving_logs.append(np.log(left.values))
            pair_logs.append(np.log(share + left(pairs["before"].to_numpy()) * by_word(pairs["word"].to_numpy())))
        keys = _pair_keys(pairs["before"].to_numpy(np.int64), pairs["word"].to_numpy(np.int64))
        return cls(
            _Table(by_word.keys, word_logs[0] - word_logs[1], 0.0),
            _Table(keys, pair_logs[0] - pair_logs[1], 0.0),
            _Table(left.keys, leaving_logs[0] - leaving_logs[1], 0.0),
        )

    def ratios(self, texts: list[str]) -> np.ndarray:
        """Length-normalised log likelihood ratio of the toxic to the ordinary model; 0 for texts without words."""
        owner, words, before = _pairs(texts)
        each = self.pairs(_pair_keys(before, words), self.words(words) + self.leaving(before))
        counts = np.bincount(owner, minlength=len(texts))
        return np.bincount(owner, each, len(texts)) / (counts + 5) ** LENGTH_POWER

    def _calibrate(self, sample: DataFrame) -> None:
        """Place the middle where marking all texts above it gives the best F1 measure."""

        def measure(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in text_batches(frames):
                yield pd.DataFrame({"toxic": rows["toxic"], "ratio": self.ratios(rows["text"].tolist())})

        found = sample.select("text", "toxic").mapInPandas(measure, "toxic int, ratio double").toPandas().sort_values("ratio")
        toxic, ratio = found["toxic"].to_numpy(), found["ratio"].to_numpy()
        if toxic.any() and not toxic.all():
            caught = toxic[::-1].cumsum()[::-1]
            quality = 2 * caught / (np.arange(len(toxic), 0, -1) + toxic.sum())
            at = int(quality[1:].argmax()) + 1
            self.middle = float(ratio[at - 1 : at + 1].mean())
            self.slope = 4 / max(float(np.median(ratio[toxic == 1])) - self.middle, 1e-3)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, from 0 to 1, and `predicted` (1 from 0.5 on) for the column `text`.

        Columns of that name are replaced. Rows map one to one. A NULL text is an empty one, with a ratio of 0.
        """

        def judge(texts: list[str]) -> pd.DataFrame:
            distance = self.slope * (self.ratios(texts) - self.middle)
            return pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(distance, -50, 50)))})

        found = docs.withColumn("_found", from_texts(lambda: judge, "score double")).withColumn("score", F.col("_found.score"))
        return found.drop("_found").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; `held_out` marks the other fifth."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_table(spark, tables, "documents").select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "text")
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic")
    return ToxicityModel.fit(docs.where("NOT held_out").join(labels, "doc_id")).score(docs).drop("text")
