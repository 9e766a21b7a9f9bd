"""Removal of long byte strings that occur more than once, with suffix arrays over what candidates differ in."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import stored, text_batches
from eventide.llm.spans import SMALL_ROWS, join_by_document, keyed, small
from eventide.llm.suffixes import suffix_array
from eventide.llm.words import mixed
from eventide.session import read_table

#: Bytes whose hash decides where strings are compared, and start positions that are compared together.
GRAM, STEP = 16, 64
#: Symbols that one task sorts.
SYMBOLS = 200_000
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


def _powers(factor: int, size: int) -> np.ndarray:
    powers = np.full(size, factor, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _over_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def string_blocks(data: np.ndarray, length: int, values: np.ndarray) -> np.ndarray:
    """Blocks of up to `STEP` neighbouring strings of `length` bytes, cut alike wherever the strings stand.

    Each string is placed by the smallest hash of its `GRAM`-byte runs. Strings with that run in common, at distances
    from it in the same range, form a block. Columns: start of the part that all strings of the block share, a hash of
    that part and the range, and a hash of all bytes of the block.
    """
    size = len(data)
    sums = np.append(np.uint64(0), np.cumsum(values[data] * _powers(_FACTOR, size), dtype=np.uint64))
    back = _powers(_INVERSE, size + 1)

    def hashed(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((sums[stop] - sums[start]) * back[start] + (stop - start).astype(np.uint64))

    at = np.arange(size - GRAM + 1)
    bits = np.uint64(max(int(size).bit_length(), 1))
    grams = (hashed(at, at + GRAM) >> bits << bits) | at.astype(np.uint64)
    anchors = (_over_window(grams, length - GRAM + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ranges = (anchors - np.arange(len(anchors))) // STEP
    first = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(ranges) != 0)))
    start = anchors[first] - ranges[first] * STEP
    low, high = np.maximum(start - STEP + 1, 0), np.minimum(start + length, size)
    stop = np.minimum(start - STEP + 1 + length, size)
    core = hashed(start, np.maximum(stop, start)) + ranges[first].astype(np.uint64)
    whole = mixed(hashed(low, high) + mixed((start - low).astype(np.uint64) * np.uint64(STEP + 1) + (high - start).astype(np.uint64)))
    return np.stack([start, mixed(core).view(np.int64), whole.view(np.int64)], axis=1)


def _repeated_starts(left: list[bytes], right: list[bytes], groups: np.ndarray, window: int) -> list[np.ndarray]:
    """For each row, the places where a string starts that another row of its group holds too.

    A row stands for left + shared part + right. The shared part is one symbol, equal in a group only, so equal strings
    of `window` symbols around it are equal strings of text. They are neighbours in the suffix array.
    """
    text, starts, rows = [], [], []
    for i, (before, after, group) in enumerate(zip(left, right, groups.tolist(), strict=True)):
        first = len(text)
        text += [b + 1 for b in before]
        text.append(300 + group)
        text += [b + 1 for b in after]
        here = range(max(0, len(before) + 1 - window), min(len(before), len(before) + 1 + len(after) - window) + 1)
        starts += [first + t for t in here]
        rows += [i] * len(here)
        text.append(0)
    found = [np.zeros(0, np.int64) for _ in left]
    if not starts:
        return found
    symbols = np.array(text)
    marks = np.full(len(text), -1)
    marks[starts] = np.arange(len(starts))
    order = marks[suffix_array(text)]
    order = order[order >= 0]
    places, owners = np.array(starts)[order], np.array(rows)[order]
    same = np.zeros(len(order) + 1, bool)
    for a in range(1, len(order), 20_000):
        here = np.arange(a, min(a + 20_000, len(order)))
        views = symbols[places[here][:, None] + np.arange(window)] == symbols[places[here - 1][:, None] + np.arange(window)]
        same[here] = views.all(axis=1)
    again = same[:-1] | same[1:]
    offsets = np.cumsum([0, *(len(a) + len(b) + 2 for a, b in zip(left, right, strict=True))])
    by_row = np.argsort(owners[again], kind="stable")
    owner, place = owners[again][by_row], places[again][by_row]
    for i, some in zip(*np.unique(owner, return_index=True), strict=True):
        found[i] = np.sort(place[some : some + np.searchsorted(owner[some:], i, side="right")] - offsets[i])
    return found


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Byte ranges (`start`, `stop`) of each document (`_id`, `_hash`) that repeated strings of `length` bytes cover.

    1. Texts are cut into blocks of neighbouring strings; blocks whose shared part stands nowhere else are dropped.
    2. Blocks that are equal as a whole repeat as a whole.
    3. Of blocks that share only a part, the differing ends are sorted as suffixes, which shows the strings in common.

    Ranges of a document may overlap. Only the ends of blocks are sent to other tasks, a few bytes for each edit.
    """
    values = np.random.default_rng(9).integers(1, 2**63, 256, np.uint64)
    place = "_id bigint, _hash bigint, start bigint"

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in text_batches(frames):
            encoded = [text.encode() for text in rows["text"]]
            long = [i for i, data in enumerate(encoded) if len(data) >= length]
            if long:
                found = [string_blocks(np.frombuffer(encoded[i], np.uint8), length, values) for i in long]
                owner = np.repeat(long, [len(f) for f in found])
                columns = pd.DataFrame(np.concatenate(found), columns=["start", "core", "whole"])
                yield pd.concat([rows[["_id", "_hash"]].iloc[owner].reset_index(drop=True), columns], axis=1)

    texts = keyed(docs).select("_id", "_hash", "text")
    blocks = stored(texts.mapInPandas(cut, f"{place}, core bigint, whole bigint"), "string-blocks")
    shared = blocks.groupBy("core").count().where("count > 1").select("core")
    blocks = stored(blocks.join(stored(shared, "shared-parts"), "core"), "shared-blocks")
    kinds = stored(
        blocks.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("_id", "_hash", "start")).alias("one")), "block-kinds"
    )
    equal = blocks.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"]).select("_id", "_hash", "start")
    equal = equal.select("_id", "_hash", (F.col("start") - STEP + 1).alias("start"), (F.col("start") + length).alias("stop"))

    partly = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 AND least = 1")
    wanted = kinds.join(stored(partly.select("core"), "differing-parts"), "core")
    places = F.collect_list(F.struct(F.col("one.start").alias("start"), "core", "n")).alias("places")
    wanted = stored(wanted.groupBy(F.col("one._id").alias("_id"), F.col("one._hash").alias("_hash")).agg(places), "block-places")

    def ends(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc, key, text, found in frame.itertuples(index=False):
                data, out = text.encode(), []
                for p in found:
                    start = p["start"]
                    stop = start - STEP + 1 + length
                    out.append((doc, key, start, p["core"], p["n"], data[max(0, start - STEP + 1) : start], data[stop : stop + STEP - 1]))
                yield pd.DataFrame(out, columns=["_id", "_hash", "start", "core", "n", "before", "after"])

    found = join_by_document(texts, small(wanted, SMALL_ROWS // 10), "inner")
    found = stored(found.mapInPandas(ends, f"{place}, core bigint, n bigint, before binary, after binary"), "block-ends")
    tasks = 1 + found.count() * 2 * STEP // SYMBOLS

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        groups = np.unique(rows["core"], return_inverse=True)[1]
        starts = _repeated_starts(rows["before"].tolist(), rows["after"].tolist(), groups, STEP)
        out = []
        for doc, key, start, before, n, at in zip(rows["_id"], rows["_hash"], rows["start"], rows["before"], rows["n"], starts, strict=True):
            if len(at) and n == 1:
                runs = np.split(at, np.flatnonzero(np.diff(at) > 1) + 1)
                first = start - len(before)
                out += [(doc, key, first + int(r[0]), first + int(r[-1]) + length) for r in runs]
        return pd.DataFrame(out, columns=["_id", "_hash", "start", "stop"])

    # A fixed number of partitions: few bytes take long to sort, so Spark must not merge partitions by size.
    dealt = found.withColumn("task", F.pmod(F.xxhash64("core"), F.lit(tasks))).repartition(tasks, "task")
    some = dealt.groupBy("task").applyInPandas(compare, f"{place}, stop bigint")
    return equal.unionByName(some)


def _kept(data: bytes, spans: Iterable[dict]) -> tuple[list[bytes], int]:
    """What is left of `data`, and the number of separate ranges removed."""
    kept, at, runs = [], 0, 0
    for start, stop in sorted((max(s["start"], 0), min(s["stop"], len(data))) for s in spans):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, stop)
    return [*kept, data[at:]], runs


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document's bytes without those that any repeated string of `length` bytes covers.

    Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans` (separate ranges removed), `kept_sha256` and `kept`, the
    remaining bytes, for each row of `docs`. All occurrences go, the first too. NULL texts are empty. Strings never
    reach from one document into another; rows that repeat an id and its text are documents of their own.
    """
    spans = repeated_spans(docs, length)
    lists = stored(spans.groupBy("_id", "_hash").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "repeated-spans")
    joined = join_by_document(keyed(docs).select("_id", "_hash", "text"), small(lists, SMALL_ROWS // 10), "left")

    def remove(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in text_batches(frames):
            out = []
            for doc, text, found in zip(rows["_id"], rows["text"], rows["spans"], strict=True):
                data = text.encode()
                parts, runs = _kept(data, found) if found is not None and len(found) else ([data], 0)
                kept = b"".join(parts)
                out.append((doc, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return joined.mapInPandas(remove, schema)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the bytes of repeated 400-byte strings: sizes and a checksum of what is left."""
    return without_repeats(read_table(spark, tables, "documents")).drop("kept")
