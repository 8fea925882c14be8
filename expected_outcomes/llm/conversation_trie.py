"""The prefix trie of conversations: which beginnings they share, and what that saves.

A conversation is a sequence of turns, here one digest of role and text each.
Sorted by these, conversations with a common beginning are neighbours, and how many
turns two neighbours share says where the trie forks. Each task joins its stretch of
the order: the pairs of neighbours are taken by the number of turns they share,
deepest first, and united; each union makes the node at which the two parts fork, and
everything below that node is complete.

Only the first and the last conversation of a stretch can share more with what lies
outside. What is open on their two paths is all that is left of a stretch. These
remains, in order, are again a stretch of neighbours that is joined in the same way,
many at a time, until one is left. So a beginning that most conversations share
costs no task more than its stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from expected_outcomes.llm.text import word_count
from expected_outcomes.sources.storage import materialize

#: Bytes of a turn's digest.
DIGEST = 16
#: Stretches whose remains are joined at once.
JOINED = 64

_OPEN = "array<struct<depth: int, convs: long, least: long, children: long, leaves: long, saved: long>>"
_NODE = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
         "parent_conv_id long, node binary, parent binary")
_FOUND = f"kind string, part long, place int, turns binary, words array<int>, open {_OPEN}, ends binary, {_NODE}"
_TYPES = {
    "kind": pa.string(), "part": pa.int64(), "place": pa.int32(), "turns": pa.binary(), "words": pa.list_(pa.int32()),
    "open": pa.list_(pa.struct([("depth", pa.int32()), *((n, pa.int64()) for n in ("convs", "least", "children", "leaves", "saved"))])),
    "ends": pa.binary(), **dict.fromkeys(("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"), pa.int64()),
    "ends_sha256": pa.string(), "parent_conv_id": pa.int64(), "node": pa.binary(), "parent": pa.binary()}


class _Open:
    """What is known so far of a node that may still grow."""
    __slots__ = ("convs", "least", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, convs=0, least=None, children=0, leaves=0, saved=0, ends=None, waiting=None):
        self.convs, self.least, self.children, self.leaves, self.saved = convs, least, children, leaves, saved
        self.ends, self.waiting = ends or [], waiting or []

    def add(self, other: _Open) -> None:
        self.convs += other.convs
        self.least = other.least if self.least is None else self.least if other.least is None else min(self.least, other.least)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends += other.ends
        self.waiting += other.waiting


class Strand:
    """A conversation, or a path that is left of a stretch: its turns' digests, their words and the open nodes by depth."""
    __slots__ = ("turns", "words", "open")

    def __init__(self, turns: bytes, words: list[int], open_nodes: dict[int, _Open]):
        self.turns, self.words, self.open = turns, words, open_nodes


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two sequences have in common from the start."""
    low, high = 0, min(len(one), len(other)) // DIGEST
    if one[:high * DIGEST] == other[:high * DIGEST]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if one[low * DIGEST:middle * DIGEST] == other[low * DIGEST:middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def node_names(turns: bytes) -> list[bytes]:
    """A name for the node of every number of first turns, 0 included."""
    names = [b""]
    for at in range(0, len(turns), DIGEST):
        names.append(hashlib.md5(names[-1] + turns[at:at + DIGEST]).digest())
    return names


def join_strands(strands: list[Strand], final: bool, named: bool) -> tuple[list[dict], list[Strand]]:
    """The nodes that are complete once sorted strands are joined, and what stays open.

    Unless the join is `final`, the paths of the first and the last strand stay open. Nodes
    carry their names if `named`, and those of parents that stay open in any case.
    """
    nodes: list[dict] = []
    last, root = len(strands) - 1, list(range(len(strands)))
    names: dict[int, list[bytes]] = {}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def name(i: int, depth: int) -> bytes:
        if i not in names:
            names[i] = node_names(strands[i].turns)
        return names[i][depth]

    def complete(i: int, until: int) -> None:
        """Close the nodes of a part that are deeper than `until`."""
        strand = strands[i]
        for depth in range(max(strand.open, default=0), until, -1):
            found = strand.open.pop(depth)
            leaves = found.leaves if found.children else 1
            saved = found.saved + ((found.convs - 1) * strand.words[depth - 1] if depth else 0)
            for child in found.waiting:
                nodes[child]["parent_conv_id"] = found.least
            nodes.append({
                "conv_id": found.least, "depth": depth, "n_convs": found.convs, "n_children": found.children,
                "n_leaves": leaves, "saved_tokens": saved, "parent_conv_id": None, "node": name(i, depth) if named else None,
                "ends_sha256": None if named else hashlib.sha256(",".join(map(str, sorted(found.ends))).encode()).hexdigest()})
            if depth:
                above = _Open(found.convs, found.least, 1, leaves, saved, None, [len(nodes) - 1])
                if depth - 1 in strand.open:
                    strand.open[depth - 1].add(above)
                else:
                    strand.open[depth - 1] = above

    # A part is named after its first strand, or its last where that stays open.
    held = set() if final else {0, last}
    lengths = np.array([shared_turns(a.turns, b.turns) for a, b in zip(strands, strands[1:])], dtype=np.int64)
    for edge in np.argsort(-lengths, kind="stable").tolist():
        one, other, depth = find(edge), find(edge + 1), int(lengths[edge])
        if one in held and other in held:
            continue  # the two paths that stay open
        if other in held:
            one, other = other, one
        for i in (one, other):
            if i not in held:
                complete(i, depth)
        for at, found in strands[other].open.items():
            if at in strands[one].open:
                strands[one].open[at].add(found)
            else:
                strands[one].open[at] = found
        strands[other].open, root[other] = {}, one
    if final:
        if strands:
            complete(find(0), -1)
        return nodes, []
    for i in sorted(held):
        for depth, found in strands[i].open.items():
            for child in found.waiting:
                nodes[child]["parent"] = name(i, depth)
    return nodes, [strands[i] for i in sorted(held)]


def _batches(rows: list[dict], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(rows), size):
        yield pa.RecordBatch.from_arrays([pa.array([r.get(k) for r in rows[i:i + size]], t) for k, t in _TYPES.items()], list(_TYPES))


def _rows(part: int, nodes: list[dict], left: list[Strand]) -> list[dict]:
    rows = [{"kind": "node"} | n for n in nodes]
    for place, strand in enumerate(left):
        still = [{"depth": d, "convs": n.convs, "least": n.least, "children": n.children, "leaves": n.leaves, "saved": n.saved}
                 for d, n in sorted(strand.open.items())]
        rows.append({"kind": "strand", "part": part, "place": place, "turns": strand.turns, "words": strand.words, "open": still})
        if any(n.ends for n in strand.open.values()):
            names = node_names(strand.turns)
            rows += [{"kind": "ends", "part": part, "place": place, "node": names[d],
                      "ends": ",".join(map(str, sorted(n.ends))).encode()} for d, n in strand.open.items() if n.ends]
    return rows


def _of_stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the conversations of one task."""
    from pyspark import TaskContext

    strands = []
    for batch in batches:
        for conv, turns, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "turns", "words"))):
            strands.append(Strand(turns, words, {len(words): _Open(1, conv, ends=[conv])}))
    if strands:
        yield from _batches(_rows(TaskContext.get().partitionId(), *join_strands(strands, final=False, named=False)))


def _join_remains(final: bool):
    def join(group: pa.Table) -> pa.Table:
        strands = []
        rows = sorted(group.to_pylist(), key=lambda r: (r["part"], r["place"]))
        for r in rows:
            still = {o.pop("depth"): _Open(**o) for o in r["open"]}
            # Nodes on the path that hold nothing of their own are open as well.
            strands.append(Strand(r["turns"], r["words"], still))
        found = _rows(rows[0]["part"] // JOINED, *join_strands(strands, final, named=True))
        return pa.Table.from_batches(_batches(found, max(1, len(found))))

    return join


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined pieces of every node; pieces come in order."""
    node, state = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [state.hexdigest()]})

    for batch in batches:
        for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if name != node:
                if state:
                    yield done()
                node, state = name, hashlib.sha256(ends)
            else:
                state.update(b"," + ends)
    if state:
        yield done()


def turn_digest(turn: Column) -> Column:
    """Hex digits that are the same for turns with equal role and text only."""
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))


def gather_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                 text_column: str = "text") -> DataFrame:
    """(id, turns): every conversation of a table with a row per turn, in the order of the turns.

    A null turn comes first. Rows with the same turn go by role, then text.
    """
    row = F.struct(F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text"))
    return turns.groupBy(id_column).agg(F.transform(
        F.sort_array(F.collect_list(row)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """One row per distinct beginning of the conversations: their first 0, 1, 2, ... turns.

    `conversations` has one row per conversation with an array of turns, structs of
    `role` and `text`; null counts as empty in both, and a null array as no turns. Rows
    without an id are left out, rows that share an id count each. Turns are compared by
    128-bit digests.

    conv_id: the smallest id that begins so, with `depth` turns. parent_conv_id: that of
    one turn less, null at the root. n_convs: conversations that begin so. n_children: next
    turns. n_leaves: longest beginnings in the subtree. saved_tokens: words that need not
    be read again if each node of the subtree is read once. ends_sha256: digest of the ids,
    ascending and comma-joined, of the conversations that end there. An empty table gives
    an empty result.
    """
    turns = F.coalesce(F.col(turns_column), F.array().cast(conversations.schema[turns_column].dataType))
    rows = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, turn_digest), "")).alias("turns"),
        F.transform(turns, lambda t: word_count(t["text"]).cast("int")).alias("words"))
    ordered = rows.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    found = materialize(ordered.mapInArrow(_of_stretch, _FOUND), "trie-stretches")
    levels, columns = [found], [c.split()[0] for c in _NODE.split(", ")]
    remains = found.where("kind = 'strand'")
    while (last := remains.agg(F.max("part")).first()[0]) is not None:
        group = F.floor(F.col("part") / JOINED)
        joined = materialize(remains.groupBy(group).applyInArrow(_join_remains(last < JOINED), _FOUND), "trie-joins")
        levels.append(joined)
        remains = joined.where("kind = 'strand'")
    nodes = [level.where("kind = 'node'").select(columns) for level in levels]
    if len(levels) == 1:
        return nodes[0].drop("node", "parent")
    pieces = found.where("kind = 'ends'").select("node", "part", "place", "ends")
    ends = (pieces.repartition("node").sortWithinPartitions("node", "part", "place")
            .mapInArrow(_hash_ends, "node binary, ends_sha256 string"))
    # Nodes on the paths between stretches: few, and looked up by their children.
    late = nodes[1]
    for more in nodes[2:]:
        late = late.unionByName(more)
    late = late.drop("ends_sha256").join(ends, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    parents = late.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    return nodes[0].unionByName(late).join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "of_parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
