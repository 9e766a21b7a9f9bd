from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm.decontamination import contamination, without_contaminated
from eventide.llm.hidden_markov import HiddenMarkov
from eventide.llm.language_model import CLASSES, SETTLED, STATES, TextModel, _sequences
from eventide.llm.languages import LanguageModel, with_languages
from eventide.llm.neighbours import nearest
from eventide.llm.toxicity import ToxicityModel


def test_forward_and_expected_counts_equal_stepwise_recursion():
    random_ = np.random.default_rng(0)
    states, symbols = 3, 7
    model = HiddenMarkov(random_.dirichlet(np.ones(3)), random_.dirichlet(np.ones(3), 3), random_.dirichlet(np.ones(7), 3))
    lengths = np.array([1, 31, 32, 33, 70])
    seen = random_.integers(0, symbols, lengths.sum())
    logs, counts = [], 0
    for own in np.split(seen, np.cumsum(lengths)[:-1]):
        forward, total = [model.start], 0.0
        for symbol in own:
            new = forward[-1] @ model.moves * model.emits[:, symbol]
            total += math.log10(new.sum())
            forward.append(new / new.sum())
        logs.append(total)
        ahead, moves, emits = np.ones(states), np.zeros((states, states)), np.zeros((states, symbols))
        for t in range(len(own) - 1, -1, -1):
            both = forward[t][:, None] * model.moves * model.emits[:, own[t]] * ahead
            moves += both / both.sum()
            emits[:, own[t]] += both.sum(axis=0) / both.sum()
            ahead = model.moves @ (model.emits[:, own[t]] * ahead)
            ahead /= ahead.sum()
        start = model.start * ahead
        counts = counts + np.concatenate([start / start.sum(), moves.ravel(), emits.ravel()])
    typical = [np.log10(model.typical[own]).sum() for own in np.split(seen, np.cumsum(lengths)[:-1])]
    assert np.allclose(model.log10_likelihoods(seen, lengths) + typical, logs)
    assert np.allclose(model.expected_counts(seen, lengths), counts)


def test_text_probabilities(made_documents, made_texts, odd_documents, no_documents):
    train = made_documents.where("doc_id % 3 > 0")
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for i, t in enumerate(made_texts)}
    counts = Counter(w for i, own in words.items() if i % 3 for w in own)
    size = counts.total() + 0.5 * (len(counts) + 1)
    model = TextModel.fit(train)
    for row in model.score(made_documents, ["doc_id"]).collect():
        own = words[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), counts.total())
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.5) / size) for w in own), rel_tol=1e-9)
        assert row.score < 0
    assert model.score(odd_documents, ["doc_id"]).count() == 5
    assert TextModel.fit(no_documents).score(odd_documents, ["doc_id"]).where("score <= 0").count() == 5


def test_a_rare_language_among_many_copies_forms_states(spark):
    # Invented languages: the second has one text in a hundred, after 2,500 copies of the first one's.
    random.seed(6)
    common, rare = ["ka", "to", "mi"], ["sch", "ung", "erz"]
    texts = [" ".join(random.choices(common, k=12))] * 2_500 + [" ".join(random.choices(rare, k=12)) for _ in range(25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    states = TextModel.fit(docs).states
    _, classes, lengths = _sequences(texts)
    again = HiddenMarkov.from_counts(states.expected_counts(classes, lengths), STATES, CLASSES + 1)
    gain = again.expectation(classes, lengths)[0] - states.expectation(classes, lengths)[0]
    assert abs(gain) <= 2 * SETTLED * len(classes)


def test_languages_of_held_out_texts(spark, odd_documents, no_documents):
    # Invented languages: each has syllables of its own.
    random.seed(2)
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["ção", "lh", "os"]}
    rows = [(lang, " ".join("".join(random.choices(parts, k=3)) for _ in range(40))) for lang, parts in kinds.items() for _ in range(20)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("score", F.lit("replaced"))
    model = LanguageModel.fit(docs.limit(45).union(docs))
    assert with_languages(docs, model).where("lang <> lang_pred OR score NOT BETWEEN 0 AND 1").count() == 0
    unknown = with_languages(odd_documents.where("text IS NULL"), model).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}
    assert with_languages(docs, LanguageModel.fit(no_documents)).where("lang_pred <> 'und'").count() == 0


def test_toxic_words_mark_held_out_texts(spark, no_documents, odd_documents):
    # Invented insults among invented ordinary words.
    random.seed(3)
    words, bad = [f"w{i}" for i in range(200)], ["grobble", "snarfy", "quibbus"]
    rows = []
    for i in range(400):
        own = random.choices(words, k=60)
        if i % 4 == 0:
            own[5:7] = random.sample(bad, 2)
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = ToxicityModel.fit(docs.where("doc_id < 300"))
    assert model.score(docs.where("doc_id >= 300")).where("predicted <> toxic").count() <= 2
    assert model.score(odd_documents).where("score BETWEEN 0 AND 1").count() == 5
    empty = ToxicityModel.fit(no_documents.withColumn("toxic", F.lit(1)))
    assert empty.score(docs).where("score BETWEEN 0 AND 1").count() == 400


@pytest.mark.parametrize("length", [3, 10])
def test_benchmark_windows_equal_a_plain_search(spark, made_documents, made_texts, length):
    items = [(1, " ".join((made_texts[0] or "").split()[20:45])), (2, "ONE!"), (3, None), (4, "..."), (5, "世界 😀 É"), (6, "a, B")]
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    windows: dict[tuple[str, ...], set[str]] = {}
    for item, text in items:
        words = find((text or "").translate(lower))
        n = min(length, len(words))
        for a in range(len(words) - n + 1 if words else 0):
            windows.setdefault(tuple(words[a : a + n]), set()).add(str(item))
    table = spark.createDataFrame(items, "item_id int, text string")
    clean = set()
    for row in contamination(made_documents, table, length).collect():
        words, hit, held = find((made_texts[row["_id"]] or "").translate(lower)), set(), set()
        for n in {len(w) for w in windows}:
            for a in range(len(words) - n + 1):
                if tuple(words[a : a + n]) in windows:
                    hit |= set(range(a, a + n))
                    held |= windows[tuple(words[a : a + n])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(held))
        if not hit:
            clean.add(row["_id"])
    assert {r.doc_id for r in without_contaminated(made_documents, table, length).collect()} == clean


def test_odd_documents_and_no_benchmark(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "item_id int, text string")
    assert without_contaminated(odd_documents, none).count() == 5
    some = spark.createDataFrame([(1, "same words again and again the same words again and")], "item_id int, text string")
    assert without_contaminated(odd_documents, some).count() == 2
    assert without_contaminated(no_documents, some).count() == 0


def test_neighbours_reach_the_recall_of_brute_force(spark):
    random_ = np.random.default_rng(5)
    vectors = random_.normal(size=(1500, 16)).round(3)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = nearest(table, table.where("vec_id % 50 = 0"), 10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], scores[own["vec_id"]])
        hits += len(set(order) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 30
    assert hits >= 0.9 * 300
    assert nearest(table.where("vec_id < 0"), table).count() == 0
