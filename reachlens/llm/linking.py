"""Connected components of similar texts, found through keys that they share.

The input are postings (key, node, size): a key is anything that two similar
texts have in common (a signature band, a shingle), a node a distinct text. They
travel in blocks of neighbouring keys. Texts are compared in two steps, so that a group of thousands of
near copies never becomes all of its pairs:

1. within each key every node is compared with one leader only. Keys choose among several leaders of a
   group, so the links found join nearly all of it;
2. the nodes that share a key, but not yet a component, are compared by fixed-size sketches of their
   sets, block by block. Only pairs that can be similar leave the task, to be compared on their whole sets.
   Keys of many nodes can have more precise sketches, made for their nodes only.

Common keys are cut into blocks, and a task works on one pair of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.storage import stored
from reachlens.llm.wordscan import mix64

# Text bytes whose keys make one block: some hundred thousand postings of 14 bytes.
BLOCK_BYTES = 8 << 20
BLOCK_ROWS = 4096
LEADERS = 64
# Nodes of a key from which on more precise sketches are worth their making.
CROWDED = 32
PAIRS_PER_BATCH = 1 << 18
# Bits of a sketch, and pairs of sketches compared at once.
SKETCH_BITS = 1024
SKETCH_PAIRS = 1 << 15
PAIRS_PER_SLICE = 2048

_SHARED = "key long, node long, size int, leader long, leader_size int, sketch binary"
# Tells by arrays of sketches, one row of 64-bit words each, which pairs can be similar.
Possible = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False) for c in batch.columns]


_POSTING = np.dtype([("key", "<u8"), ("node", "<i8"), ("size", "<u2")])
# What a block stores of its postings, column by column: its number implies the upper half of a key.
_STORED = {"key": "<u4", "node": "<i8", "size": "<u2"}
MAX_SIZE = 0xFFFF


def posting_blocks(
    keys: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, blocks: int
) -> pa.RecordBatch:
    """Postings (unsigned keys) as one row ``(block, postings)`` for each block of the key space.

    Sizes above :data:`MAX_SIZE` count as that. Two keys of a block whose lower halves are equal become
    one, which costs a comparison and loses nothing.
    """
    block = ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    block = block[order]
    # Equal nodes stay neighbours, so the columns compress well.
    columns = [
        (keys & np.uint64(0xFFFFFFFF)).astype(_STORED["key"])[order],
        nodes.astype(_STORED["node"], copy=False)[order],
        np.minimum(sizes, MAX_SIZE).astype(_STORED["size"])[order],
    ]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1]).astype(np.int64)
    ends = np.append(cuts[1:], len(block))
    parts = [b"".join(c[a:b].tobytes() for c in columns) for a, b in zip(cuts.tolist(), ends.tolist())]
    return pa.RecordBatch.from_arrays(
        [pa.array(block[cuts]), pa.array(parts, pa.binary())], ["block", "postings"]
    )


def sketch_blocks(nodes: np.ndarray, sketches: np.ndarray, blocks: int) -> pa.RecordBatch:
    """Sketches (a row of 64-bit words for each node) to be dealt like :func:`posting_blocks`.

    Their blocks have negative numbers, which the nodes decide, so that all copies of a sketch meet.
    """
    rows = np.column_stack([nodes.view(np.uint64), sketches])
    block = (nodes.view(np.uint64) % np.uint64(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    rows, block = rows[order], block[order]
    cuts = np.flatnonzero(np.diff(block)) + 1
    names = -1 - block[np.concatenate([[0], cuts]).astype(np.int64)]
    width = np.array([rows.shape[1]], dtype=np.uint64).tobytes()
    parts = [width + part.tobytes() for part in np.split(rows, cuts)]
    return pa.RecordBatch.from_arrays([pa.array(names), pa.array(parts, pa.binary())], ["block", "postings"])


def _distinct_sketches(parts: list[pa.Scalar]) -> Iterator[pa.RecordBatch]:
    """Each node's sketch once, as rows without a key."""
    if not parts:
        return
    words = [np.frombuffer(part.as_buffer(), np.uint64) for part in parts]
    rows = np.concatenate([w[1:].reshape(-1, int(w[0])) for w in words])
    rows = rows[np.unique(rows[:, 0], return_index=True)[1]]
    for i in range(0, len(rows), SKETCH_PAIRS):
        part = rows[i : i + SKETCH_PAIRS]
        none = pa.nulls(len(part), pa.int64())
        sketches = np.ascontiguousarray(part[:, 1:])
        offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * sketches.shape[1] * 8)
        packed = pa.Array.from_buffers(pa.binary(), len(part), [None, offsets.buffers()[1], pa.py_buffer(sketches)])
        small = pa.nulls(len(part), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [none, pa.array(part[:, 0].view(np.int64)), small, none, small, packed],
            ["key", "node", "size", "leader", "leader_size", "sketch"],
        )


def _unpacked(block: int, stored_part: pa.Scalar) -> np.ndarray:
    """The postings of one row of :func:`posting_blocks`."""
    data = stored_part.as_buffer()
    n = data.size // sum(np.dtype(kind).itemsize for kind in _STORED.values())
    rows, at = np.empty(n, dtype=_POSTING), 0
    for name, kind in _STORED.items():
        rows[name] = np.frombuffer(data, kind, n, at)
        at += n * np.dtype(kind).itemsize
    rows["key"] |= np.uint64(block << 32)
    return rows


def block_count(docs: DataFrame) -> int:
    """Blocks for the keys of all texts, one for each :data:`BLOCK_BYTES` of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + size // BLOCK_BYTES


def sketch(members: np.ndarray) -> np.ndarray:
    """A set of hashes as one bit for each residue that occurs, and its size."""
    bits = np.zeros(SKETCH_BITS, dtype=bool)
    bits[members % np.uint64(SKETCH_BITS)] = True
    return np.append(np.packbits(bits).view(np.uint64), np.uint64(len(members)))


def may_be_similar(x: np.ndarray, y: np.ndarray, hundredths: int) -> np.ndarray:
    """Whether the sets behind two arrays of :func:`sketch` rows can have the similarity.

    A bit that only one of them has stands for a member that the other lacks.
    """
    n_x, n_y = x[:, -1].astype(np.int64), y[:, -1].astype(np.int64)
    x, y = x[:, :-1], y[:, :-1]
    only_x = np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64)
    only_y = np.bitwise_count(y & ~x).sum(axis=1, dtype=np.int64)
    both = np.minimum(n_x - only_x, n_y - only_y)
    return (100 + hundredths) * both >= hundredths * (n_x + n_y)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings of keys that at least two nodes have, each with its key's leader; and the sketches."""
    parts, sketches = [], []
    for batch in batches:
        for block, part in zip(batch.column("block").to_pylist(), batch.column("postings")):
            if block < 0:
                sketches.append(part)
            else:
                parts.append(_unpacked(block, part))
    yield from _distinct_sketches(sketches)
    sketches.clear()
    if not parts:
        return
    rows = np.concatenate(parts)
    parts.clear()
    rows = rows[np.argsort(rows["key"], kind="stable")]
    key = rows["key"]
    again = key[1:] == key[:-1]
    shared = np.zeros(len(key), dtype=bool)
    shared[1:] |= again
    shared[:-1] |= again
    rows = rows[shared]
    # Different keys rank a group's nodes differently, so it has a few leaders.
    salt = (rows["key"] % np.uint64(LEADERS)) << np.uint64(32)
    rank = mix64(rows["node"].view(np.uint64) ^ salt)
    rows = rows[np.lexsort((rank, rows["key"]))]
    key, node = rows["key"], rows["node"]
    fresh = np.ones(len(rows), dtype=bool)
    fresh[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
    rows = rows[fresh]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = rows["key"][1:] != rows["key"][:-1]
    at = np.flatnonzero(first)
    length = np.diff(np.append(at, len(rows)))
    leader = np.repeat(at, length)
    several = np.repeat(length > 1, length)
    rows, lead = rows[several], rows[leader][several]
    for i in range(0, len(rows), PAIRS_PER_BATCH):
        part, its = (x[i : i + PAIRS_PER_BATCH] for x in (rows, lead))
        columns = (
            part["key"].view(np.int64),
            part["node"],
            part["size"].astype(np.int32),
            its["node"],
            its["size"].astype(np.int32),
        )
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(np.ascontiguousarray(c)) for c in columns), pa.nulls(len(part), pa.binary())],
            ["key", "node", "size", "leader", "leader_size", "sketch"],
        )


def shared_postings(postings: DataFrame, blocks: int) -> DataFrame:
    """``(key, node, size, leader, leader_size)`` of keys that several nodes have, and ``(node, sketch)`` of all.

    A task sorts the postings of a block as arrays, so single postings never
    become rows of a shuffle.
    """
    return postings.repartition(blocks, "block").mapInArrow(_shared, _SHARED)


def _starts_of(*cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end row of the group of equal values that each row is in."""
    change = np.ones(len(cols[0]), dtype=bool)
    change[1:] = False
    for c in cols:
        change[1:] |= c[1:] != c[:-1]
    at = np.flatnonzero(change)
    group = np.cumsum(change) - 1
    return at[group], np.append(at[1:], len(change))[group]


def _possible_pairs(rows: pa.RecordBatch, possible: Possible) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes from different components within each run of (key, left, right).

    A run's rows are sorted by side and component. With one block in the run,
    a row meets all rows after its own component; with two, a row of the left
    block meets every row of the right one.
    """
    key, left, right, side, part, node = _columns(rows.drop_columns(["sketch"]))
    sketches = _outlines(rows.column("sketch"))
    _, run_end = _starts_of(key, left, right)
    _, part_end = _starts_of(key, left, right, side, part)
    _, side_end = _starts_of(key, left, right, side)
    begin = np.where(left == right, part_end, side_end)
    count = run_end - begin
    done = np.concatenate([[0], np.cumsum(count)])
    low = 0
    while low < len(key):
        high = int(np.searchsorted(done, done[low] + SKETCH_PAIRS, "right")) - 1
        high = max(high, low + 1)
        n = count[low:high]
        x = np.repeat(np.arange(low, high), n)
        y = np.arange(len(x)) - np.repeat(done[low:high] - done[low], n) + begin[x]
        low = high
        keep = part[x] != part[y]
        x, y = x[keep], y[keep]
        keep = possible(sketches[x], sketches[y])
        x, y = x[keep], y[keep]
        if len(x):
            a, b = np.minimum(node[x], node[y]), np.maximum(node[x], node[y])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _outlines(column: pa.Array) -> np.ndarray:
    """Sketches as rows of 64-bit words."""
    if len(column) == 0:
        return np.zeros((0, 1), np.uint64)
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def without_impossible(pairs: DataFrame, sketches: DataFrame, possible: Possible) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches allow the similarity."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = _outlines(batch.column("x")), _outlines(batch.column("y"))
                yield batch.select(["a", "b"]).filter(pa.array(possible(x, y)))

    for node, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(sketches.select(F.col("node").alias(node), F.col("sketch").alias(name)), node)
    return pairs.select("a", "b", "x", "y").mapInArrow(keep, "a long, b long")


def _pairs_within(known: DataFrame, keys: DataFrame, sketches: DataFrame, possible: Possible) -> DataFrame:
    """Pairs ``(a, b)`` of the nodes that share one of ``keys`` (key, n) but no component, and can be similar."""
    keys = keys.select("key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    rows = known.join(keys, "key").join(sketches, "node")
    rows = rows.withColumn("block", F.expr("int(pmod(xxhash64(node), blocks))"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    rows = rows.select(
        "key",
        F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right"),
        F.expr("int(block > other)").alias("side"),
        "part",
        "node",
        "sketch",
    )
    run = ["key", "left", "right"]
    dealt = rows.repartition(*run).sortWithinPartitions(*run, "side", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if held is not None:
                batch = pa.concat_batches([held, batch])
            if batch.num_rows == 0:
                continue
            # The last run may go on in the next batch.
            last = int(_starts_of(*_columns(batch.select(run)))[0][-1])
            if last:
                yield from _possible_pairs(batch.slice(0, last), possible)
            held = batch.slice(last)
        if held is not None:
            yield from _possible_pairs(held, possible)

    return dealt.mapInArrow(compare, "a long, b long")


def pairs_between(
    shared: DataFrame,
    labels: DataFrame,
    sketches: DataFrame,
    possible: Possible,
    hundredths: int,
    precise: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Distinct pairs ``(a, b)`` that share a key but not a component and can be similar.

    ``sketches`` are (node, sketch) of all nodes. ``precise`` makes those of :func:`sketch` for a table of
    nodes; keys of more than :data:`CROWDED` nodes are compared by these, since pairs grow with the square of
    a key's nodes and rough sketches would let too many pass.
    """
    known = shared.select("key", "node").join(
        labels.withColumnRenamed("component", "part"), "node", "left"
    )
    known = stored(known.withColumn("part", F.coalesce("part", "node")))
    mixed = known.groupBy("key").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n")
    )
    mixed = mixed.where("low < high").select("key", "n")
    if precise is None:
        return _pairs_within(known, mixed, sketches, possible).distinct()
    pairs = _pairs_within(known, mixed.where(F.col("n") <= CROWDED), sketches, possible)
    crowded = mixed.where(F.col("n") > CROWDED)
    nodes = stored(known.join(crowded, "key").select("node").distinct())
    if not nodes.isEmpty():
        among = _pairs_within(known, crowded, precise(nodes), lambda x, y: may_be_similar(x, y, hundredths))
        pairs = pairs.union(among)
    return pairs.distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of ``links`` (a, b): distributed union-find.

    A component is named by its smallest node. Each round hangs every node
    and its neighbours under the smallest node in sight, first the larger
    neighbours, then the smaller ones, until nothing moves. Rounds grow with
    the logarithm of the longest chain; each is written to the shared folder.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct()
    )
    before = None
    while True:
        state = edges.agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")
        ).first()
        if state == before or state.n == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        low = low.withColumn("low", F.least("a", "low"))
        large = (
            both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(low).distinct())


def similar_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    sets: Callable[[pa.Array], Iterator[np.ndarray]],
    hundredths: int,
) -> DataFrame:
    """The pairs ``(a, b)`` whose texts' sets have a Jaccard similarity of ``hundredths`` / 100.

    ``texts`` has one row ``(node, text)`` for each node in question, and maybe others;
    ``sets`` gives each text's set as sorted distinct numbers.
    """
    both = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b")
    both = both.join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, PAIRS_PER_SLICE):
                part = batch.slice(i, PAIRS_PER_SLICE)
                texts = pa.concat_arrays([part.column("a_text"), part.column("b_text")])
                distinct = texts.dictionary_encode()
                of = list(sets(distinct.dictionary))
                at = distinct.indices.to_pylist()
                yes = []
                for x, y in zip(at[: part.num_rows], at[part.num_rows :]):
                    both = np.sort(np.concatenate([of[x], of[y]]))
                    same = int(np.count_nonzero(both[1:] == both[:-1]))
                    yes.append(100 * same >= hundredths * (len(both) - same))
                yield part.select(["a", "b"]).filter(pa.array(yes))

    return both.select("a", "b", "a_text", "b_text").mapInArrow(keep, "a long, b long")


def linked_components(
    postings: DataFrame,
    blocks: int,
    verify: Callable[[DataFrame], DataFrame],
    possible: Possible,
    hundredths: int,
    precise: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``(node, component)`` of every node linked with another one.

    ``postings`` are rows of :func:`posting_blocks` and :func:`sketch_blocks` with ``blocks`` blocks;
    sizes may be 0 where they aren't known. ``verify`` takes distinct pairs ``(a, b)`` and returns those
    with a similarity of ``hundredths`` / 100. All such pairs that share a key and that
    ``possible`` lets pass are linked. ``precise`` is as in :func:`pairs_between`.
    """
    dealt = stored(shared_postings(postings, blocks))
    shared = dealt.where("key is not null")
    sketches = dealt.where("sketch is not null").select("node", "sketch")
    low, high = F.least("size", "leader_size"), F.greatest("size", "leader_size")
    pairs = shared.where((F.col("leader") != F.col("node")) & (100 * low >= hundredths * high))
    pairs = pairs.select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b"))
    links = stored(verify(stored(without_impossible(pairs.distinct(), sketches, possible))))
    more = stored(pairs_between(shared, components(links), sketches, possible, hundredths, precise))
    return components(links.union(stored(verify(more))))
