from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from eventide.llm.frames import stored
from eventide.llm.packing import pack_documents, pack_lengths
from eventide.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def ids(vocabulary, made_texts):
    tokenizer = Tokenizer.from_file(vocabulary)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(made_texts)}


def test_counts_equal_the_tokenizer_library(made_documents, made_texts, vocabulary, ids):
    for row in token_counts(made_documents, vocabulary, limit=100).collect():
        n = len(ids[row.doc_id])
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len((made_texts[row.doc_id] or "").encode()), n > 100)


def test_odd_and_missing_rows(odd_documents, no_documents, vocabulary):
    assert sorted(r.n_tokens for r in token_counts(odd_documents, vocabulary).collect())[:2] == [0, 0]
    assert pack_documents(odd_documents, vocabulary).count() == 5
    assert token_counts(no_documents, vocabulary).count() == pack_documents(no_documents, vocabulary).count() == 0


def test_packed_pieces_rebuild_every_document(made_documents, vocabulary, ids):
    rows = pack_documents(made_documents, vocabulary, capacity=256).toPandas()
    for doc, pieces in rows.groupby("doc_id"):
        own = np.array([*ids[doc], 0], "<u4")
        pieces = pieces.sort_values("piece")
        assert pieces["length"].sum() == len(own)
        assert set(pieces["length"].iloc[1:]) <= {256}
        for start, length, crc in zip(pieces["start"], pieces["length"], pieces["ids_crc32"], strict=True):
            assert zlib.crc32(own[start : start + length].tobytes()) == crc
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]]
        assert ends[-1] <= 256


def test_fillings_use_all_items_and_waste_little():
    counts = np.random.default_rng(1).integers(0, 40, 101)
    fillings = pack_lengths(counts, 100)
    used = np.zeros(101, int)
    for items, times in fillings:
        assert sum(items) <= 100
        for item in items:
            used[item] += times
    assert used[1:].tolist() == counts[1:].tolist()
    gaps: list[int] = []
    for item in np.repeat(np.arange(101), counts)[::-1].tolist():
        fits = [gap for gap in gaps if gap >= item > 0]
        if fits:
            gaps.remove(min(fits))
        if item:
            gaps.append((min(fits) if fits else 100) - item)
    assert sum(times for _, times in fillings) <= 1.02 * len(gaps)


def test_stored_tables_are_made_from_small_frames(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    numbers = spark.range(0, 5000, numPartitions=1)
    sizes = numbers.mapInPandas(lambda frames: (pd.DataFrame({"rows": [len(f)]}) for f in frames), "rows bigint")
    got = [r["rows"] for r in stored(sizes, "frame-sizes").collect()]
    assert sum(got) == 5000 and max(got) <= 1000
    assert spark.conf.get(setting) == before
