from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm import near_duplicates as near
from eventide.llm.components import components
from eventide.llm.line_chunks import without_repeated_chunks
from eventide.llm.repeats import without_repeats
from eventide.llm.suffixes import suffix_array


def groups(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    """Smallest reachable id of each document, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[a : a + width]) for a in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("block", [near.BLOCK, 1_500])
def test_groups_equal_those_of_all_pairs(made_documents, made_texts, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    found = {r.doc_id: r.component_id for r in near.near_duplicates(made_documents, 3, 85).collect()}
    assert found == groups(dict(enumerate(made_texts)), 3, 85)


def test_odd_and_missing_rows(odd_documents, no_documents):
    rows = near.near_duplicates(odd_documents).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, True), (0, True), (1, True), (1, True), (2, True)]
    assert near.near_duplicates(no_documents).count() == 0
    assert without_repeats(no_documents).count() == without_repeated_chunks(no_documents).count() == 0
    assert without_repeats(odd_documents).count() == without_repeated_chunks(odd_documents).count() == 5


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_equals_sorting(symbols):
    assert suffix_array(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_repeated_strings_are_removed_byte_by_byte(made_documents, made_texts):
    length = 400
    data = {i: (t or "").encode() for i, t in enumerate(made_texts)}
    seen = Counter(d[i : i + length] for d in data.values() for i in range(len(d) - length + 1))
    for row in without_repeats(made_documents, length).collect():
        own = data[row.doc_id]
        covered = np.zeros(len(own) + 1, bool)
        for i in range(len(own) - length + 1):
            if seen[own[i : i + length]] > 1:
                covered[i : i + length] = True
        kept = bytes(b for b, c in zip(own, covered, strict=False) if not c)
        assert (row.kept, row.n_removed) == (kept, len(own) - len(kept))
        assert row.n_spans == (np.diff(covered.astype(int), prepend=0) == 1).sum()
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_passages_that_stand_earlier_are_removed_whole(spark, made_texts):
    # Invented lines: passages of 2 to 40 lines in other surroundings each time.
    texts = []
    for size in (2, 3, 4, 5, 6, 40):
        passage = "".join(f"shared line {i} of {size}\n" for i in range(size))
        texts += [f"intro {i} {size}\nmore {i} {size}\n{passage}end {i} {size}\nlast {i} {size}" for i in range(3)]
        texts += [f"only {size}\n{passage}".rstrip("\n"), passage + f"rest {size}"]
    texts += ["shared line 1 of 40\nshared line 2 of 40\nshared line 1 of 6\nshared line 2 of 6", "a\nb\na\nb\nc", "x\nx\nx"]
    texts += ["single line", "single line", "single line\nnew", *(t for t in made_texts if t)]
    seen, expected = set(), []
    for text in texts:
        lines = text.split("\n")
        cut = np.zeros(len(lines), bool)
        for i in range(len(lines) - 1):
            for size in range(2, min(6, len(lines) - i) + 1):
                passage = tuple(lines[i : i + size])
                cut[i : i + size] |= passage in seen
                seen.add(passage)
        runs = (np.diff(cut.astype(int), prepend=0) == 1).sum()
        expected.append((runs, "\n".join(line for line, gone in zip(lines, cut, strict=True) if not gone)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in without_repeated_chunks(docs).collect()}
    assert [(found[i].n_spans, found[i].text.rstrip("\n")) for i in range(len(texts))] == [(n, t.rstrip("\n")) for n, t in expected]
    assert found[1].text == "intro 1 2\nmore 1 2\nend 1 2\nlast 1 2"
