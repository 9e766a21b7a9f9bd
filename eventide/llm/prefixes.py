"""What conversations share: figures of every sequence of turns that some conversation starts with."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import stored
from eventide.llm.spans import small
from eventide.session import read_table

#: Bytes that stand for a turn in a path. Two different turns have the same ones with a probability of 2**-128.
TURN = 16
#: Conversations per shard, and the most shards, so that splitters and skeleton stay small.
SHARD, SHARDS = 20_000, 20_000
#: Paths sampled per shard, and the first bytes of a path that a splitter keeps.
SAMPLED, SPLITTER = 10, 64 * TURN
#: Ids that one row carries towards the digest of a node in several shards.
ENDS = 50_000
#: No id is larger, so that the smallest id of no conversations never hides one.
NO_ID = 2**63 - 1

_NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, path binary"
)
_PARTS = f"{_NODES}, parent binary, chars bigint, shard bigint, part bigint, ends string"


class Node:
    """A sequence of turns while its subtree is read, with the sums over its ends and over its complete children."""

    __slots__ = ("below", "chars", "children", "convs", "depth", "ends", "first", "leaves", "path", "saved", "sha")

    def __init__(self, depth: int, chars: int, path: bytes | None = None, sha: str | None = None):
        self.depth, self.chars, self.path, self.sha = depth, chars, path, sha
        self.first = NO_ID
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[int] = []
        self.below: list[list] = []

    def meet(self, first: int, convs: int) -> None:
        self.convs += convs
        self.first = min(self.first, first)

    def complete(self, parent: Node | None) -> list[list]:
        """Add the complete subtree to the parent. Gives the rows that are ready: a row waits for its parent's id."""
        self.saved += (self.convs - 1) * self.chars
        self.leaves = self.leaves or 1
        sha = self.sha or sha256(",".join(map(str, self.ends)).encode()).hexdigest()
        row = [self.first, self.depth, None, self.convs, self.children, self.leaves, self.saved, sha, self.path]
        for child in self.below:
            child[2] = self.first
        if parent is None:
            return [*self.below, row]
        parent.meet(self.first, self.convs)
        parent.children += 1
        parent.leaves += self.leaves
        parent.saved += self.saved
        parent.below.append(row)
        return self.below


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their start."""
    most, n = min(len(a), len(b)) // TURN, 0
    while n < most and a[n * TURN : (n + 1) * TURN] == b[n * TURN : (n + 1) * TURN]:
        n += 1
    return n


class Shard:
    """The trie of one range of sorted paths.

    Prefixes of the range's splitters form the skeleton: they may go on in other shards, so they give partial figures.
    """

    def __init__(self, number: int, splitters: list[tuple[bytes, int]]):
        self.number = number
        self.bounds = [path for path, _ in splitters[max(number - 1, 0) : number + 1]]
        self.path, self.open = b"", [Node(0, 0)]

    def add(self, path: bytes, conv: int, chars: Iterable[int]) -> Iterator[list]:
        yield from self.close(_shared(self.path, path))
        self.open += [Node(depth, n) for depth, n in enumerate(chars, 1) if depth >= len(self.open)]
        self.path = path
        self.open[-1].ends.append(conv)
        self.open[-1].meet(conv, 1)

    def close(self, depth: int = -1) -> Iterator[list]:
        """Rows of `_PARTS` for the nodes deeper than `depth`, which no later path shares."""
        skeleton = max((_shared(self.path, bound) for bound in self.bounds), default=-1)
        while len(self.open) > depth + 1:
            node = self.open.pop()
            if node.depth > skeleton:
                yield from ([*row, *[None] * 5] for row in node.complete(self.open[-1] if self.open else None))
            else:
                yield from self._partial(node, self.path[: node.depth * TURN])

    def _partial(self, node: Node, path: bytes) -> Iterator[list]:
        yield from ([*row, path, *[None] * 4] for row in node.below)
        sums = [node.convs, node.children, node.leaves, node.saved]
        for part, at in enumerate(range(0, max(len(node.ends), 1), ENDS)):
            ends = ",".join(map(str, node.ends[at : at + ENDS]))
            yield [node.first, node.depth, None, *sums, None, path, None, node.chars, self.number, part, ends]
            sums = [0] * 4


def _frame(rows: Iterable[list], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[field.split()[0] for field in schema.split(", ")], dtype=object)


def _digests(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each path's ids. The ids arrive in order and are only read through, never held together."""
    path, sha, filled = None, None, False
    for frame in frames:
        done = []
        for key, ends in zip(frame["path"], frame["ends"], strict=True):
            if key != path:
                if path is not None:
                    done.append((path, sha.hexdigest()))
                path, sha, filled = key, sha256(), False
            if ends:
                sha.update(f",{ends}".encode() if filled else ends.encode())
                filled = True
        yield pd.DataFrame(done, columns=["path", "sha"])
    if path is not None:
        yield pd.DataFrame([(path, sha.hexdigest())], columns=["path", "sha"])


def _skeleton(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete the nodes that several shards share. They arrive by path, so a parent comes before its children."""
    open_nodes: list[Node] = []

    def close(depth: int) -> Iterator[list]:
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            yield from node.complete(open_nodes[-1] if open_nodes else None)

    last = b""
    for frame in frames:
        rows: list[list] = []
        for r in frame.itertuples(index=False):
            rows += close(_shared(last, r.path) + 1 if open_nodes else 0)
            node = Node(r.depth, r.chars, r.path, r.sha)
            node.first, node.convs, node.children, node.leaves, node.saved = r.first, r.convs, r.children, r.leaves, r.saved
            open_nodes.append(node)
            last = r.path
        yield _frame(rows, _NODES)
    yield _frame(close(0), _NODES)


def whole_conversations(turns: DataFrame) -> DataFrame:
    """One row per `conv_id` with all its `turns` (`role`, `text`), from a table with one row per turn.

    Turns are in the order of `turn`, NULL first, then of role and text. NULL roles and texts become empty.
    """
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    listed = F.sort_array(F.collect_list(F.struct("turn", *said)))
    return turns.groupBy("conv_id").agg(F.transform(listed, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def prefix_figures(conversations: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row for each distinct sequence of turns that a conversation starts with, the empty one included.

    `conversations` has `conv_id` and `turns` (an array of `role` and `text`; NULL, in place of any of them, counts as
    empty); other columns are ignored. Rows with a NULL id are left out, rows that repeat an id are members of their own.
    A table without rows has no sequences. Returns per sequence:

    - `conv_id`, the smallest id of its members (the conversations that start with it), and `depth`, its length;
    - `parent_conv_id`, that of the sequence without the last turn (NULL for the empty one);
    - `n_convs`, its members, `n_children`, the sequences one turn longer, and `n_leaves`, those without children below it;
    - `saved_tokens`: characters of turns that need not be stored or computed again in its subtree;
    - `ends_sha256`: SHA-256 of the ids of the members that end here, ascending and comma-joined.

    Conversations are sorted by paths of turn digests and cut into ranges of about `shard`. Each range builds its own
    trie. Only sequences on the way to a splitter can lie in several ranges; their partial figures are added up. Copies
    of one conversation are split by their ids.
    """
    spark = conversations.sparkSession

    def digest(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(2 * TURN))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.length(t["text"]), F.lit(0))).alias("chars"),
    )
    paths = stored(paths, "paths")
    shards = min(-(-paths.count() // shard), SHARDS)
    sample = paths.orderBy(F.xxhash64("conv_id")).limit(SAMPLED * shards if shards > 1 else 0)
    sampled = sorted((bytes(r[0]), r[1]) for r in sample.select(F.substring("path", 1, SPLITTER), "conv_id").collect())
    splitters = spark.sparkContext.broadcast(sampled[SAMPLED::SAMPLED])

    @F.pandas_udf("int")
    def range_of(path: pd.Series, conv: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(splitters.value, key) for key in zip(path, conv, strict=True)], dtype="int32")

    def tries(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = None
        for frame in frames:
            rows: list[list] = []
            for number, path, conv, chars in frame.itertuples(index=False, name=None):
                if trie is None or trie.number != number:
                    rows += trie.close() if trie else []
                    trie = Shard(number, splitters.value)
                rows += trie.add(path, conv, chars)
            yield _frame(rows, _PARTS)
        if trie:
            yield _frame(trie.close(), _PARTS)

    ranged = paths.select(range_of("path", "conv_id").alias("shard"), "path", "conv_id", "chars")
    ranged = ranged.repartitionById(max(shards, 1), "shard").sortWithinPartitions("shard", "path", "conv_id")
    parts = stored(ranged.mapInPandas(tries, _PARTS), "tries")

    partial = parts.where("chars IS NOT NULL")
    in_order = partial.select("path", "shard", "part", "ends").repartition("path").sortWithinPartitions("path", "shard", "part")
    sums = {"convs": "n_convs", "children": "n_children", "leaves": "n_leaves", "saved": "saved_tokens"}
    shared = partial.groupBy("path", "depth", "chars").agg(
        F.min("conv_id").alias("first"), *[F.sum(column).alias(name) for name, column in sums.items()]
    )
    # At most one row per splitter and turn, so that one task can add them up from the leaves to the root.
    shared = shared.join(in_order.mapInPandas(_digests, "path binary, sha string"), "path")
    skeleton = stored(shared.repartition(1).sortWithinPartitions("path").mapInPandas(_skeleton, _NODES), "skeleton")
    parents = small(skeleton.select(F.col("path").alias("parent"), F.col("conv_id").alias("_parent_conv_id")))
    rest = parts.where("chars IS NULL").join(parents, "parent", "left")
    columns = [c for c in skeleton.columns if c not in ("path", "parent_conv_id")]
    rows = rest.select(*columns, F.coalesce("parent_conv_id", "_parent_conv_id").alias("parent_conv_id"))
    order = ["conv_id", "depth", "parent_conv_id", *columns[2:]]
    return rows.select(*order).union(skeleton.select(*order))


def conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """Figures of all prefixes in the table `conversations`, as its conversations are."""
    return prefix_figures(whole_conversations(read_table(spark, tables, "conversations")))
