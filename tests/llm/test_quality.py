from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import quality as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_figures(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_figures_equal_plain_counts(made_documents, made_texts):
    # Invented texts: repeated lines, windows that overlap themselves, and other white space than ASCII.
    made_texts = [*made_texts, "a\nb\n a\na\n\n\nb\n", "x " * 7, "a b c d e f a b c d e f", "a b c d e a b c d", "p q r s " * 9, "#*$ %&|<> \\ ^ 12"]
    rows = [(i, t, ["en", None][i % 2], "s") for i, t in enumerate(made_texts)]
    docs = made_documents.sparkSession.createDataFrame(rows, "doc_id bigint, text string, lang string, symbols string")
    found = {r.doc_id: tuple(r)[1:7] for r in q.quality(docs).collect()}
    assert found == {i: plain_figures(t) for i, t in enumerate(made_texts)}


@pytest.mark.parametrize(("a", "b", "apart"), [([1, 1], [3, 3], 0), ([1, 0], [0, 5], 1), ([1, 1, 0], [1, 0, 1], math.sqrt(0.5)), ([0, 0], [1, 1], None)])
def test_distance(spark, a, b, apart):
    row = spark.range(1).select(q.jensen_shannon(*[F.array(*[F.lit(float(x)) for x in v]) for v in (a, b)]).alias("d")).first()
    assert row.d == apart if apart is None else row.d == pytest.approx(apart)


def test_texts_unlike_their_language_go(spark):
    # Invented prose of two languages, and texts made of symbols, capitals or the other language's words.
    rng = random.Random(2)
    words = {"xa": ["the", "of", "and", "house", "tree", "walks"], "xb": ["der", "die", "und", "haus", "baum", "geht"]}

    def prose(lang: str) -> str:
        return " ".join(rng.choice(words[lang]) + rng.choice(["", "", "", ","]) for _ in range(80))

    good = [(i, prose(lang), lang) for i, lang in enumerate(["xa", "xb"] * 60)]
    bad = [(1000, " ".join(f"{w}$$$" for w in prose("xa").split()), "xa"), (1001, prose("xa").upper(), "xa"), (1002, prose("xb"), "xa")]
    rows = [*good, *bad, (1003, prose("xa"), None)]
    found = {r.doc_id: r.kept for r in q.quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert [i for i, kept in found.items() if not kept] == [1000, 1001, 1002]


def test_odd_and_missing_rows(odd_documents, no_documents):
    rows = q.quality(odd_documents).collect()
    assert len(rows) == 5
    assert not any(r.kept for r in rows)
    assert q.quality(no_documents).count() == 0


def test_no_python_workers(made_documents):
    plan = q.quality(made_documents)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
