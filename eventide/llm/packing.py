"""Packing tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bpe import PieceMemory, load_bpe, token_bytes
from eventide.llm.frames import stored, text_batches
from eventide.session import read_table

#: Pieces of one length that are numbered together in one task.
NUMBERED = 2_000

Pattern = tuple[tuple[int, ...], int]


def token_pieces(df: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token runs of at most `capacity` ids: each text's ids, then `end_id`.

    Only longer texts are cut; their first piece takes what full pieces leave over. `start` counts the document's ids
    before the piece, `ids_crc32` is the checksum of its ids as little-endian 32-bit integers.
    """

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = PieceMemory(load_bpe(vocabulary), token_bytes)
        end = int(end_id).to_bytes(4, "little")
        for rows in text_batches(frames):
            out = []
            for doc, runs in zip(rows["doc_id"], ids_of(rows["text"].tolist()), strict=True):
                ids = b"".join([*runs, end])
                size = len(ids) // 4
                cuts = [0, *range(size % capacity or capacity, size, capacity), size]
                out += [
                    (doc, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                ]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": rows["doc_id"].dtype})

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return df.select("doc_id", "text").mapInPandas(cut, schema)


def _exact_partners(free: np.ndarray, gap: int, length: int, partners: int) -> tuple[int, ...] | None:
    """One, two or three (`partners`) available lengths that add up to `gap`, beside one item of `length`."""

    def enough(*parts: int) -> bool:
        return all(free[p] >= n for p, n in Counter((length, *parts)).items())

    if partners == 1:
        return (gap,) if enough(gap) else None
    some = free[: gap + 1] > 0
    if partners == 2:
        pairs = np.flatnonzero(some & some[::-1])[::-1].tolist()
        return next(((a, gap - a) for a in pairs if enough(a, gap - a)), None)
    pairs = np.rint(np.convolve(some.astype(np.float32), some.astype(np.float32))[: gap + 1]) > 0
    for a in np.flatnonzero(some & pairs[::-1])[::-1]:
        rest = gap - a
        halves = some[: rest + 1]
        for b in np.flatnonzero(halves & halves[::-1])[::-1][:4]:
            if b and b < rest and enough(a, b, rest - b):
                return int(a), int(b), int(rest - b)
    return None


def pack_lengths(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Fillings of sequences for `counts[n]` items of each length n: item lengths, and how many sequences take them.

    From the longest down, an item's gap is closed exactly by one other item while such are available, then by two, then
    by three; what remains is placed into the tightest gap that takes it. The work depends on the number of distinct
    lengths only.
    """
    free = np.zeros(capacity + 1, np.int64)
    free[: len(counts)] = counts
    free[0] = 0
    fillings: list[Pattern] = [((capacity,), int(free[capacity]))] if free[capacity] else []
    free[capacity] = 0
    for partners in (1, 2, 3):
        for length in range(capacity - 1, 0, -1):
            while free[length] and (found := _exact_partners(free, capacity - length, length, partners)):
                need = Counter((length, *found))
                times = min(int(free[p]) // n for p, n in need.items())
                for p, n in need.items():
                    free[p] -= n * times
                fillings.append(((length, *found), times))
    gaps: dict[int, list[Pattern]] = {}
    for length in np.flatnonzero(free)[::-1].tolist():
        left = int(free[length])
        while left and (fits := [g for g in gaps if g >= length]):
            gap = min(fits)
            items, times = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            taken = min(times, left)
            if times > taken:
                gaps.setdefault(gap, []).append((items, times - taken))
            gaps.setdefault(gap - length, []).append(((*items, length), taken))
            left -= taken
        each = capacity // length
        for size, times in ((each, left // each), (left % each, 1)):
            if size and times:
                gaps.setdefault(capacity - size * length, []).append(((length,) * size, times))
    return fillings + [filling for same in gaps.values() for filling in same]


def _slots(fillings: list[Pattern]) -> np.ndarray:
    """For each length, runs of places: length, number of its first item, first sequence, offset in the sequence."""
    numbered: Counter[int] = Counter()
    slots, sequence = [], 0
    for items, times in fillings:
        offset = 0
        for length in items:
            slots.append((length, numbered[length], sequence, offset))
            numbered[length] += times
            offset += length
        sequence += times
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece a `sequence_id` and an `offset`, so that sequences hold up to `capacity` tokens without gaps.

    Only the number of pieces of each length, at most `capacity` figures, decides on the fillings. Pieces of a length
    are numbered in small groups and take the places of their length in that order. An empty table gives an empty one.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots = _slots(pack_lengths(counts, capacity))
    groups = F.array(*[F.lit(int(n)) for n in np.maximum(1, -(-counts // NUMBERED))])
    dealt = pieces.withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.get(groups, F.col("length").cast("int")))
    )
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "_group").count()
    before = sizes.select("length", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = dealt.withColumn("_number", F.row_number().over(inside) - 1).join(before, ["length", "_group"])

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        span = int(counts.max()) + 1
        firsts = slots[:, 0] * span + slots[:, 1]
        for rows in frames:
            at = np.searchsorted(firsts, rows["length"] * span + rows["_number"], side="right") - 1
            yield rows.drop(columns="_number").assign(
                sequence_id=slots[at, 2] + rows["_number"] - slots[at, 1], offset=slots[at, 3]
            )

    columns = [F.col(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
    return numbered.select(*columns, (F.col("_number") + F.col("_before")).alias("_number")).mapInPandas(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )


def pack_documents(df: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Tokenise texts and pack them; one row per piece. A NULL text is an empty one and keeps its end token."""
    return pack(stored(token_pieces(df, vocabulary, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, tables, "documents"), vocabulary)
