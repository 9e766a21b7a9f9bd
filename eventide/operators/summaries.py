"""Totals per key with a user's own summary, combined in every task before the shuffle."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Keys whose summaries a task holds before it passes them on.
HELD = 100_000


class Summary(NamedTuple):
    """How records become one summary.

    ``of(record)`` summarises one record, a tuple with the table's columns as names.  ``merge(a, b)`` combines two
    summaries, in any order and grouping.  ``rows(summary)`` gives the values for the columns in ``schema``; without
    it the summary is a tuple of them.
    """

    schema: str
    of: Callable[[Any], Any]
    merge: Callable[[Any, Any], Any]
    rows: Callable[[Any], Sequence] = tuple


def summarize(df: DataFrame, keys: Sequence[str], summary: Summary, held: int = HELD) -> DataFrame:
    """One row per key with the summary of all its records.

    Each task summarises its own records first, so a frequent key sends one small row per task (more often only if a
    task meets more than ``held`` keys).  The final merge reads summaries of a key one after another.  ``keys`` must
    not be NULL.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType([*key_fields, T.StructField("_summary", T.BinaryType())])
    final_schema = T.StructType([*key_fields, *T.DataType.fromDDL(summary.schema).fields])
    _, of, merge, rows = summary

    def partial(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, Any] = {}

        def passed_on() -> pd.DataFrame:
            return pd.DataFrame([(*k, pickle.dumps(s)) for k, s in found.items()], columns=partial_schema.names)

        for frame in frames:
            for key, record in zip(zip(*[frame[k] for k in keys], strict=True), frame.itertuples(index=False), strict=True):
                found[key] = merge(found[key], of(record)) if key in found else of(record)
            if len(found) > held:
                yield passed_on()
                found.clear()
        yield passed_on()

    def final(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, total = None, None
        for frame in frames:
            done = []
            for *key, part in frame.itertuples(index=False, name=None):
                if key == last:
                    total = merge(total, pickle.loads(part))
                    continue
                if last is not None:
                    done.append((*last, *rows(total)))
                last, total = key, pickle.loads(part)
            yield pd.DataFrame(done, columns=final_schema.names, dtype=object)
        if last is not None:
            yield pd.DataFrame([(*last, *rows(total))], columns=final_schema.names, dtype=object)

    parts = df.mapInPandas(partial, partial_schema)
    return parts.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(final, final_schema)
