"""Per-key state carried across micro-batches with ``applyInPandasWithState``.

Each function turns a streaming DataFrame into another: the state of a key
(a running maximum, a partial count window, a word's count, an open session)
lives in the checkpointed state store, so it survives batch cuts and
restarts.  A key's rows of one micro-batch arrive as Arrow chunks; functions
that depend on the order within a key sort that batch's rows, so a key's
share of one micro-batch (bounded by the trigger size) must fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _rows(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = [c for c in chunks if len(c)]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


_ACCUMULATE = {"sum": np.add, "max": np.maximum, "min": np.minimum}


def running_stream(
    df: DataFrame,
    key: str = "key",
    order: str = "seq",
    value: str = "value",
    kind: str | np.ufunc = "max",
    out: str = "running_max",
    out_type: str = "int",
) -> DataFrame:
    """One row per input line: ``order, key, out``, the key's running value
    across all batches so far.

    ``kind`` is ``sum``, ``max``, ``min`` or an associative NumPy ufunc (a
    user reduce); the key's state is its value after the last line seen.
    """
    fn = _ACCUMULATE[kind] if isinstance(kind, str) else kind
    cast = "int32" if out_type == "int" else "int64"

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _rows(chunks)
        if pdf.empty:
            return
        pdf = pdf.sort_values(order, kind="stable")
        run = fn.accumulate(pdf[value].astype("int64").to_numpy())
        if state.exists:
            run = fn(run, state.get[0])
        state.update((int(run[-1]),))
        yield pd.DataFrame({order: pdf[order].to_numpy(), key: k[0], out: run.astype(cast)})

    return df.select(key, order, value).groupBy(key).applyInPandasWithState(
        step,
        f"{order} bigint, {key} string, {out} {out_type}",
        "last bigint",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def running_max_stream(df: DataFrame, key: str = "key", order: str = "seq", value: str = "value") -> DataFrame:
    """One row per input line: ``order, key, running_max`` over all batches so far."""
    return running_stream(df, key, order, value, "max", "running_max", "int")


def count_windows_stream(
    df: DataFrame, size: int = 5, key: str | None = "key", order: str = "seq", value: str = "value"
) -> DataFrame:
    """Per key, one row per complete group of ``size`` lines: ``key, window_index, total``.

    The state keeps the key's line count and the sum of its open group, so a
    group cut across batches is emitted once, when its last line arrives;
    an incomplete tail is never emitted.  Without a key column (``key=None``)
    the whole stream is one sequence, which is serial by definition.
    """
    if key is None:
        keyed = df.withColumn("_all", F.lit(""))
        return count_windows_stream(keyed, size, "_all", order, value).drop("_all")

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _rows(chunks)
        if pdf.empty:
            return
        seen, open_sum = state.get if state.exists else (0, 0)
        pdf = pdf.sort_values(order, kind="stable")
        numbers = seen + np.arange(1, len(pdf) + 1)
        index = (numbers - 1) // size
        frame = pd.DataFrame({"w": index, "v": pdf[value].astype("int64").to_numpy()})
        sums = frame.groupby("w")["v"].agg(["sum", "count"])
        if seen % size:
            first = seen // size
            sums.loc[first, "sum"] += open_sum
            sums.loc[first, "count"] += seen % size
        done = sums[sums["count"] == size]
        total_seen = seen + len(pdf)
        last = total_seen // size
        tail = int(sums.loc[last, "sum"]) if total_seen % size and last in sums.index else 0
        state.update((int(total_seen), tail))
        if len(done):
            yield pd.DataFrame(
                {key: k[0], "window_index": done.index.astype("int64"), "total": done["sum"].astype("int64")}
            )

    return df.select(key, order, value).groupBy(key).applyInPandasWithState(
        step,
        f"{key} string, window_index bigint, total bigint",
        "seen bigint, open_sum bigint",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def processing_sessions_stream(
    df: DataFrame, gap_ms: int = 5000, key: str = "key", time: str = "arrival_ts", value: str = "value"
) -> DataFrame:
    """Per key, sessions of arrivals closed after ``gap_ms`` of wall-clock silence.

    The state holds the open session (first and last arrival, total); each new
    batch of the key extends it (or closes it and opens a new one when the
    arrivals are further apart than the gap) and re-arms a processing-time
    timeout, whose expiry emits ``key, session_start, session_end, total``.
    """
    gap = pd.Timedelta(milliseconds=gap_ms)

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        out = []
        if state.hasTimedOut:
            start, last, total = state.get
            out.append((k[0], start, last + gap, total))
            state.remove()
        else:
            pdf = _rows(chunks)
            if not pdf.empty:
                pdf = pdf.sort_values(time, kind="stable")
                cur = state.get if state.exists else None
                for t, v in zip(pd.to_datetime(pdf[time]), pdf[value].astype("int64")):
                    if cur is not None and t - cur[1] > gap:
                        out.append((k[0], cur[0], cur[1] + gap, cur[2]))
                        cur = None
                    cur = (t, t, int(v)) if cur is None else (cur[0], t, cur[2] + int(v))
                state.update(cur)
                state.setTimeoutDuration(gap_ms)
        if out:
            yield pd.DataFrame(out, columns=[key, "session_start", "session_end", "total"])

    return df.select(key, time, value).groupBy(key).applyInPandasWithState(
        step,
        f"{key} string, session_start timestamp, session_end timestamp, total bigint",
        "start timestamp, last timestamp, total bigint",
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
