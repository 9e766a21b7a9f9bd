"""Language identification with hyperdimensional profiles of letter trigrams."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import from_texts, text_batches
from eventide.session import read_table

#: Letters share this many random vectors, chosen by code point; slot 0 is the gap between words.
SLOTS = 512
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_slots() -> np.ndarray:
    """Slot of each code point: 0 for anything that is not a letter."""
    codes = np.arange(sys.maxunicode + 1)
    letters = np.fromiter((chr(c).isalpha() for c in range(len(codes))), bool, len(codes))
    return np.where(letters, 1 + (codes ^ (codes >> 8) * 37) % (SLOTS - 1), 0).astype(np.int16)


@lru_cache(maxsize=2)
def _letter_vectors(dimensions: int, seed: int = 11) -> tuple[np.ndarray, ...]:
    """A random vector of +1 and -1 per slot, permuted once for each place in a trigram."""
    random = np.random.default_rng(seed)
    vectors = random.choice(np.array([-1, 1], np.float32), (SLOTS, dimensions))
    return tuple(vectors[:, random.permutation(dimensions)] for _ in range(3))


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct trigrams of each text: index of the text, trigram, count. Marks between words count as one gap."""
    lowered = [t.lower() for t in texts]
    slots = _letter_slots()[np.frombuffer("".join(f" {t} " for t in lowered).encode("utf-32-le", "replace"), np.uint32)]
    owner = np.repeat(np.arange(len(lowered)), [len(t) + 2 for t in lowered])
    keep = (slots > 0) | np.append(True, (slots[1:] != slots[:-1]) | (owner[1:] != owner[:-1]))
    slots, owner = slots[keep].astype(np.int64), owner[keep]
    grams = (slots[:-2] * SLOTS + slots[1:-1]) * SLOTS + slots[2:]
    inside = (owner[:-2] == owner[2:]) & (grams > 0)
    found, counts = np.unique(owner[:-2][inside] * SLOTS**3 + grams[inside], return_counts=True)
    return found // SLOTS**3, found % SLOTS**3, counts


def profiles(texts: list[str], dimensions: int) -> np.ndarray:
    """One vector of length 1 per text: its trigrams' vectors, bundled by their counts. Without letters it is zero.

    A trigram's vector is the product of its letters' vectors, each permuted for its place.
    """
    owner, grams, counts = _trigrams(texts)
    out = np.zeros((len(texts), dimensions), np.float32)
    if not len(grams):
        return out
    distinct, column = np.unique(grams, return_inverse=True)
    first, second, third = _letter_vectors(dimensions)
    # The width of a step is bounded, however many distinct trigrams the texts have.
    for start in range(0, len(distinct), 8192):
        some = distinct[start : start + 8192]
        bound = first[some // SLOTS**2] * second[some // SLOTS % SLOTS] * third[some % SLOTS]
        here = (column >= start) & (column < start + len(some))
        weights = np.zeros((len(texts), len(some)), np.float32)
        weights[owner[here], column[here] - start] = counts[here]
        out += weights @ bound
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


class LanguageModel:
    """Language prototypes: names, and one vector of length 1 each."""

    def __init__(self, names: list[str], vectors: np.ndarray):
        self.names, self.vectors = names, vectors

    @property
    def dimensions(self) -> int:
        return self.vectors.shape[1]

    @classmethod
    def fit(cls, labelled: DataFrame, dimensions: int = 512) -> LanguageModel:
        """Bundle the profiles of all texts of each language in columns `text` and `lang`.

        Rows without text or language are left out. Partitions send one summed vector for each language they hold.
        """

        def bundle(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[str, np.ndarray] = {}
            for rows in text_batches(frames, 200_000):
                found = profiles(rows["text"].tolist(), dimensions)
                for lang, at in rows.groupby("lang").indices.items():
                    sums[lang] = sums.get(lang, 0) + found[at].sum(axis=0, dtype=np.float64)
            if sums:
                yield pd.DataFrame({"lang": list(sums), "weights": [v.tolist() for v in sums.values()]})

        used = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
        parts = used.mapInPandas(bundle, "lang string, weights array<double>").select("lang", F.posexplode("weights"))
        rows = parts.groupBy("lang", "pos").agg(F.sum("col").alias("weight")).collect()
        names = sorted({r["lang"] for r in rows})
        vectors = np.zeros((len(names), dimensions), np.float32)
        for r in rows:
            vectors[names.index(r["lang"]), r["pos"]] = r["weight"]
        return cls(names, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Nearest language and its cosine, cut at 0; `und` and 0 for texts without letters."""
        found = profiles(texts, self.dimensions)
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosine = found @ self.vectors.T
        known = found.any(axis=1)
        best = cosine.argmax(axis=1)
        names = [self.names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        return names, np.where(known, cosine.max(axis=1).clip(0, 1), 0.0).astype(np.float64)


def with_languages(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the language of the column `text`, and `score`, the cosine. Columns of that name are replaced.

    NULL texts, and texts without a letter, get `und` and 0. Rows map one to one, so repeated rows stay.
    """

    def predict(texts: list[str]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("lang", "score"), model.predict(texts), strict=True)))

    found = df.withColumn("_found", from_texts(lambda: predict, "lang string, score double", 200_000))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def _fold(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; `held_out` marks the others."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    found = with_languages(docs.select("doc_id", "held_out", "text"), LanguageModel.fit(docs.where("NOT held_out")))
    return found.drop("text")
