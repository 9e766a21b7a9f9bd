from __future__ import annotations

from collections import Counter

import pytest

from eventide.operators.summaries import Summary, summarize


@pytest.mark.parametrize("held", [1, 3, 1000])
def test_any_split_gives_the_same_summaries(spark, held):
    # Made-up purchases: one customer has most of them, and sums leave 53 bits.
    rows = [("big" if i % 5 else f"c{i % 20}", i * 2**50, f"item{i % 3}") for i in range(400)]
    df = spark.createDataFrame(rows, "customer string, price bigint, item string").repartition(7)
    basket = Summary(
        "n int, spent string, items string",
        lambda r: (int(r.price), Counter([r.item])),
        lambda a, b: (a[0] + b[0], a[1] + b[1]),
        lambda s: (s[1].total(), str(s[0]), str(sorted(s[1].items()))),
    )
    found = {r["customer"]: (r["n"], int(r["spent"]), r["items"]) for r in summarize(df, ["customer"], basket, held).collect()}
    expected = {}
    for customer in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == customer]
        expected[customer] = (len(own), sum(r[1] for r in own), str(sorted(Counter(r[2] for r in own).items())))
    assert found == expected
    assert summarize(df.where("false"), ["customer"], basket).count() == 0
