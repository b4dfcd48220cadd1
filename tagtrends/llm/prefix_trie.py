"""The trie of conversations: which openings they share, and what storing them once saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.radix_tree import RadixTree
from tagtrends.llm.store import stored

#: Bytes of a turn's id, a hash of its role and text.
WIDTH = 16
#: Conversations that end at one node are listed in blocks of 2 ** 12 ids.
BLOCK_BITS = 12
NOTHING = hashlib.sha256().digest()
#: A node as a row. ``node`` names nodes that reached the border of a range of keys, and
#: ``parent`` a parent that was not complete yet when its child was written.
NODES = (
    "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends binary, node binary, parent binary"
)
BORDER = "place long, node binary, parent binary, depth int, size long, n_convs long, conv_id long, ends binary, n_children long, n_leaves long, saved_tokens long, opens boolean, closes boolean"


@dataclass(slots=True)
class Turn:
    """A node of the trie. The last three counts cover complete nodes below it only."""

    node: bytes | None
    parent: bytes | None
    depth: int
    size: int
    n_convs: int = 0
    conv_id: int | None = None
    ends: bytes = NOTHING
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    #: Whether the first and the last key of its range pass through the node.
    opens: bool = False
    closes: bool = False

    def add_members(self, n: int, conv_id: int | None) -> None:
        self.n_convs += n
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)

    def complete(self, parent: Turn | None) -> None:
        """Settle the node's counts and add them to its parent's."""
        self.n_leaves = self.n_leaves or 1
        self.saved_tokens += (self.n_convs - 1) * self.size
        if parent is not None:
            parent.n_children += 1
            parent.n_leaves += self.n_leaves
            parent.saved_tokens += self.saved_tokens

    def row(self, parent: Turn | None) -> tuple:
        """The complete node, in the order of NODES. ``parent`` is given if it is complete too."""
        counts = (self.n_convs, self.n_children, self.n_leaves, self.saved_tokens, self.ends, self.node)
        return (self.conv_id, self.depth, parent.conv_id if parent else None, *counts, None if parent else self.parent)


def range_nodes(keys: list[tuple[bytes, tuple[int, int, bytes], bytes]]) -> tuple[list[tuple], dict[bytes, Turn]]:
    """Nodes of a sorted range of distinct keys: rows of the complete ones, and the others by name.

    A key is the ids of a conversation's turns, with (conversations, smallest id, digest of
    the ids) and the turns' sizes as 4-byte numbers. Other ranges can only hold nodes that
    the first or the last key passes through.
    """
    tree = RadixTree()
    for key, value, sizes in keys:
        tree.insert(key, value, sizes)
    first, last = keys[0][0], keys[-1][0]
    names: dict[tuple[bool, int], bytes] = {}
    for side, key in ((True, first), (False, last)):
        name = hashlib.blake2b(digest_size=16)
        names[side, 0] = name.digest()
        for at in range(0, len(key), WIDTH):
            name.update(key[at : at + WIDTH])
            names[side, at // WIDTH + 1] = name.copy().digest()

    def turn(depth: int, sizes: bytes, above: Turn | None, opens: bool, closes: bool) -> Turn:
        name = names[opens, depth] if opens or closes else None
        size = int.from_bytes(sizes[4 * depth - 4 : 4 * depth]) if depth else 0
        return Turn(name, above.node if above else None, depth, size, opens=opens, closes=closes)

    # Only whole turns make nodes: the tree may also branch, or end a path, inside an id.
    found: list[tuple[Turn, Turn | None]] = [(turn(0, b"", None, True, True), None)]
    stack = [(tree.root, 0, found[0][0], True, True)]
    while stack:
        node, start, above, opens, closes = stack.pop()
        end = start + len(node.path)
        opens, closes = opens and first.startswith(node.path, start), closes and last.startswith(node.path, start)
        for depth in range(start // WIDTH + 1, end // WIDTH + 1):
            # Up to its end, a path is followed by all that lies below it.
            found.append((turn(depth, node.sample, above, opens, closes), above))
            above = found[-1][0]
        if node.value is not None:
            n, conv_id, above.ends = node.value
            above.add_members(n, conv_id)
        stack += [(below, end, above, opens, closes) for below in node]
    for own, above in reversed(found):
        if above is not None:
            above.add_members(own.n_convs, own.conv_id)
            if not (own.opens or own.closes):
                own.complete(above)
    rows = [own.row(None if above.opens or above.closes else above) for own, above in found if not (own.opens or own.closes)]
    return rows, {own.node: own for own, _ in found if own.opens or own.closes}


def join_ranges(left: dict[bytes, Turn], right: dict[bytes, Turn]) -> tuple[list[tuple], dict[bytes, Turn]]:
    """Put the border nodes of neighbouring ranges together; rows of those now complete, and the rest."""
    for name, own in right.items():
        known = left.get(name)
        if known is None:
            own.opens = False
            left[name] = own
            continue
        known.add_members(own.n_convs, own.conv_id)
        known.n_children += own.n_children
        known.n_leaves += own.n_leaves
        known.saved_tokens += own.saved_tokens
        known.ends = own.ends if known.ends == NOTHING else known.ends
        known.closes = own.closes
    for name, own in left.items():
        own.closes = own.closes and name in right
    return settled(left, [own for own in left.values() if not (own.opens or own.closes)])


def settled(border: dict[bytes, Turn], done: list[Turn]) -> tuple[list[tuple], dict[bytes, Turn]]:
    """Rows of the border nodes ``done``, from the deepest up, and the nodes that remain."""
    done.sort(key=lambda own: -own.depth)
    for own in done:
        own.complete(border.get(own.parent))
    gone = {own.node for own in done}
    rows = [own.row(border[own.parent] if own.parent in gone else None) for own in done]
    return rows, {name: own for name, own in border.items() if name not in gone}


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def conversation_trie(turns: DataFrame, range_keys: int = 20_000) -> DataFrame:
    """The prefix trie of the conversations in ``turns(conv_id, place, role, text)``.

    A node is a distinct sequence of first turns (role, text), from the root without any.
    Returns a row per node: ``conv_id``, the smallest id of the conversations that start so;
    ``depth``; the parent's ``parent_conv_id``; ``n_convs``, ``n_children``; ``n_leaves`` and
    ``saved_tokens`` of the whole subtree, the latter the text bytes that need no storing
    twice; and ``ends_sha256`` of the ids that end there, in order and joined by commas.

    Turns are ordered by ``place``, then role and a hash of the turn, so ties have one order;
    repeated rows are repeated turns. Null roles and texts are empty. A row with a null ``place`` stands for no turn: it
    makes its conversation a member of the root. Rows without a conv_id are left out, and
    without conversations there are no nodes. Other columns are ignored.

    Equal conversations are one key, however many they are. The keys are sorted over all
    tasks, ``range_keys`` of them at a time fill an adaptive radix tree, and only nodes on
    the borders between ranges (two paths a task) meet in the end. The ids of one
    conversation's turns, 20 bytes each, have to fit into a row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.when(F.col("place").isNotNull(), F.struct("place", role.alias("role"), named.alias("id"), F.octet_length(text).alias("size")))
    whole = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    whole = whole.select(
        "conv_id",
        F.unhex(F.array_join(F.col("turns.id"), "")).alias("key"),
        F.unhex(F.array_join(F.transform("turns.size", lambda n: F.lpad(F.hex(n), 8, "0")), "")).alias("sizes"),
    )
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    keys = whole.groupBy("key", "sizes", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.array_join(ids, ",").cast("binary").alias("ids")
    )
    keys = stored(keys, "conversation-keys")
    border, nodes = _arrow(BORDER), _arrow(NODES)
    both = pa.schema([*border, *(pa.field(f"n_{f.name}", f.type) for f in nodes)])

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, tuple[int, int, bytes], bytes]]:
        """One entry a key; its blocks of ids follow each other in order."""
        now = None
        for batch in batches:
            for key, sizes, n, conv_id, some in zip(*(batch.column(c).to_pylist() for c in ("key", "sizes", "n", "conv_id", "ids")), strict=True):
                if now is None or key != now[0]:
                    if now is not None:
                        yield now[0], (now[2], now[3], now[4].digest()), now[1]
                    now = [key, sizes, 0, conv_id, hashlib.sha256()]
                else:
                    now[4].update(b",")
                now[2] += n
                now[4].update(some)
        if now is not None:
            yield now[0], (now[2], now[3], now[4].digest()), now[1]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, none = TaskContext.get().partitionId(), (None,) * len(nodes)

        def rows() -> Iterator[tuple]:
            entries, open_ = distinct(batches), None
            while some := [e for _, e in zip(range(range_keys), entries, strict=False)]:
                done, new = range_nodes(some)
                if open_ is not None:
                    more, new = join_ranges(open_, new)
                    done = chain(done, more)
                open_ = new
                yield from ((None,) * len(border) + row for row in done)
            for own in (open_ or {}).values():
                counts = (own.n_children, own.n_leaves, own.saved_tokens, own.opens, own.closes)
                yield (place, own.node, own.parent, own.depth, own.size, own.n_convs, own.conv_id, own.ends, *counts, *none)

        yield from _batches(rows(), both)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join the tasks' borders in order, and complete what remains."""

        def rows() -> Iterator[tuple]:
            place, open_, new = None, None, {}
            for batch in batches:
                for at, *values in zip(*(batch.column(c).to_pylist() for c in border.names), strict=True):
                    if at != place and place is not None:
                        done, open_ = ([], new) if open_ is None else join_ranges(open_, new)
                        yield from done
                        new = {}
                    place, new[values[0]] = at, Turn(*values)
            if place is not None:
                done, open_ = ([], new) if open_ is None else join_ranges(open_, new)
                yield from done
                yield from settled(open_, list(open_.values()))[0]

        yield from _batches(rows(), nodes)

    placed = keys.repartitionByRange("key").sortWithinPartitions("key", "block")
    ddl = ", ".join([BORDER, *(f"n_{c}" for c in NODES.split(", "))])
    built = stored(placed.mapInArrow(build, ddl), "conversation-nodes")
    edge = built.where("place is not null").select(*border.names).repartition(1).sortWithinPartitions("place")
    edge = stored(edge.mapInArrow(finish, NODES), "conversation-border")
    every = built.where("place is null").select(*(F.col(f"n_{c}").alias(c) for c in nodes.names)).unionByName(edge)
    above = every.where("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return every.join(above, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.lower(F.hex("ends")).alias("ends_sha256"),
    )
