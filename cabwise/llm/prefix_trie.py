"""The trie of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are sorted, so those that open alike stand together, and each
part of the sorted order becomes a tree of its own.  Trees of neighbouring
parts overlap only along the border between them; there they are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabwise.llm.text import fingerprint, written

_NO_ID = np.iinfo(np.int64).max
_STEP = "array<struct<a: long, b: long, bytes: long>>"


def _steps(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """(conv_id, steps): per turn a hash of its place, role and text, and the bytes of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), fingerprint(role, text).alias("name"), F.octet_length(text).cast("long").alias("bytes"))
    steps = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conv_ids is not None:
        ids = conv_ids.select(F.col("conv_id").alias("id")).distinct()
        steps = ids.join(steps, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(F.col("id").alias("conv_id"), "turns")
    placed = lambda t, place: F.struct(
        F.xxhash64(t["name"]["a"], place).alias("a"), F.xxhash64(t["name"]["b"], place).alias("b"), t["bytes"].alias("bytes")
    )
    return steps.select("conv_id", F.coalesce(F.transform("turns", placed), F.array().cast(_STEP)).alias("steps"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, least id and digest of the ids of each sequence, from rows in order of sequence and id.

    The ids stream past, so a sequence may have more of them than fit in memory.
    """
    key, n, least, digest = None, 0, None, None
    row = lambda: pa.RecordBatch.from_pylist([{"a": key[0], "b": key[1], "n": n, "least": least, "ends": digest.hexdigest()}], _MEMBERS)
    for batch in batches:
        if not batch.num_rows:
            continue
        done = []
        a, b = (batch.column(i).to_numpy() for i in (0, 1))
        starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        ids = batch.column(2).to_pylist()
        for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
            if key != (a[low], b[low]):
                if key:
                    done.append(row())
                key, n, least, digest = (a[low], b[low]), 0, None, hashlib.sha256()
            known = [i for i in ids[low:high] if i is not None]
            if known:
                digest.update((("," if least is not None else "") + ",".join(map(str, known))).encode())
                least = known[0] if least is None else least
            n += high - low
        yield from done
    if key:
        yield row()


_MEMBERS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64()), ("least", pa.int64()), ("ends", pa.string())])


def _common_lengths(starts: np.ndarray, lengths: np.ndarray, *names: np.ndarray) -> np.ndarray:
    """How many first steps each sequence shares with the next one."""
    common = np.minimum(lengths[1:], lengths[:-1])
    pair = np.repeat(np.arange(len(common)), common)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(common) - common, common)
    differ = np.zeros(len(pair), bool)
    for name in names:
        differ |= name[starts[pair] + place] != name[starts[pair + 1] + place]
    np.minimum.at(common, pair[differ], place[differ])
    return common


def _merge_by_depth(lengths: np.ndarray, common: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nodes where sorted sequences end or branch: depth, first and last sequence, parent, children, least id.

    Neighbours are united in the order of how much they share, most first, so
    each union is the node at which two finished subtrees meet.
    """
    depth, low, parent = lengths.tolist(), list(range(len(lengths))), [-1] * len(lengths)
    high, children, least = list(low), [0] * len(lengths), least.tolist()
    leader, top = list(low), list(low)

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    shared = common.tolist()
    for edge in np.argsort(-common, kind="stable").tolist():
        left, right = find(edge), find(edge + 1)
        above, below = top[left], top[right]
        if depth[above] > shared[edge]:
            parent[above] = len(depth)
            for values, value in ((depth, shared[edge]), (low, low[above]), (high, 0), (parent, -1), (children, 1), (least, least[above])):
                values.append(value)
            above = parent[above]
        parent[below], high[above] = above, high[below]
        children[above] += 1
        least[above] = min(least[above], least[below])
        leader[right], top[left] = left, above
    return tuple(np.array(values, np.int64) for values in (depth, low, high, parent, children, least))


_NODE = (
    "a long, b long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends string, "
    "parent_a long, parent_b long, parent_conv_id long, border boolean, parent_on_border boolean, "
    f"part int, first {_STEP}, last {_STEP}"
)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All prefixes of one part of the sorted sequences (steps, n, least, ends), as if there were no other part.

    Nodes on a border, which other parts may hold too, are marked.  The root
    carries the part's first and last sequence.
    """
    from pyspark import TaskContext

    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    steps = table.column("steps").chunk(0)
    numbers = lambda column: column.to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = numbers(steps.value_lengths())
    starts = np.cumsum(lengths) - lengths
    a, b, size = (numbers(steps.flatten().field(i)) for i in range(3))
    n, least = numbers(table.column("n")), numbers(table.column("least").fill_null(_NO_ID))
    common = _common_lengths(starts, lengths, a, b)
    depth, low, high, parent, children, least = _merge_by_depth(lengths, common, least)

    above = np.where(parent < 0, -1, depth[parent])
    node = np.repeat(np.arange(len(depth)), depth - above)  # One row per prefix between a node and its parent.
    row_depth = np.arange(len(node)) - np.repeat(np.cumsum(depth - above) - depth - 1, depth - above)
    at, first, last = starts[low[node]], low[node], high[node]
    running = lambda values: np.concatenate(([0], np.cumsum(values)))
    between = lambda values: running(values)[last + 1] - running(values)[first]
    folded = [np.concatenate(([0], np.bitwise_xor.accumulate(values))) for values in (a, b)]
    name = lambda hashes, length: hashes[at + length] ^ hashes[at]
    bytes_before = running(size)
    total = bytes_before[starts + lengths] - bytes_before[starts]
    new = total - np.concatenate(([0], bytes_before[starts[1:] + common] - bytes_before[starts[1:]]))
    earlier = bytes_before[at + np.maximum(row_depth - 1, 0)] - bytes_before[at]
    n_convs = between(n)
    once = total[first] - earlier + running(new)[last + 1] - running(new)[first + 1]
    at_node = row_depth == depth[node]
    ends = pa.array(np.where(at_node & (lengths[first] == row_depth), first, -1))
    border = (low == 0) | (high == len(lengths) - 1)
    up = np.where(row_depth - 1 > above[node], node, parent[node])
    is_root = row_depth == 0
    root = int(np.flatnonzero(is_root)[0])
    at_root = lambda i: pa.concat_arrays([pa.nulls(root, steps.type), steps.slice(i, 1), pa.nulls(len(node) - root - 1, steps.type)])
    ids = lambda values, missing: pa.array(values, mask=missing | (values == _NO_ID))
    before = np.maximum(row_depth - 1, 0)
    columns = {
        "a": name(folded[0], row_depth),
        "b": name(folded[1], row_depth),
        "depth": row_depth,
        "conv_id": ids(least[node], np.zeros(len(node), bool)),
        "n_convs": n_convs,
        "n_children": np.where(at_node, children[node], 1),
        "n_leaves": between(np.append(common < lengths[:-1], True)),
        "saved": between(n * total) - n_convs * earlier - once,
        "ends": table.column("ends").chunk(0).take(pa.array(ends.to_numpy(), mask=ends.to_numpy() < 0)),
        "parent_a": pa.array(name(folded[0], before), mask=is_root),
        "parent_b": pa.array(name(folded[1], before), mask=is_root),
        "parent_conv_id": ids(least[up], is_root),
        "border": border[node],
        "parent_on_border": border[up] & ~is_root,
        "part": np.full(len(node), TaskContext.get().partitionId(), np.int32),
        "first": at_root(0),
        "last": at_root(len(lengths) - 1),
    }
    yield from pa.table(columns).to_batches(max_chunksize=100_000)


def _border_corrections(trees: DataFrame) -> DataFrame:
    """What neighbouring parts counted twice, per prefix that both have."""
    order = Window.orderBy("part")
    borders = trees.where("depth = 0").select("part", "first", F.lag("last").over(order).alias("before")).where("before is not null")
    equal = F.zip_with("before", "first", lambda x, y: x.eqNullSafe(y))
    borders = borders.withColumn("common", F.array_position(equal, False).cast("int") - 1)
    prefixes = borders.withColumn("depth", F.explode(F.sequence(F.lit(0), "common")))
    folded = lambda field: F.aggregate(F.slice("first", F.lit(1), F.col("depth")), F.lit(0).cast("long"), lambda x, s: x.bitwiseXOR(s[field]))
    start = F.greatest("depth", F.lit(1))
    twice: Column = F.aggregate(F.slice("first", start, F.col("common") - start + 1), F.lit(0).cast("long"), lambda x, s: x + s["bytes"])
    minus_one_if = lambda condition: -condition.cast("long")
    return prefixes.select(
        folded("a").alias("a"),
        folded("b").alias("b"),
        F.col("depth").cast("long").alias("depth"),
        F.lit(0).cast("long").alias("n_convs"),
        minus_one_if(F.col("depth") < F.col("common")).alias("n_children"),
        minus_one_if(F.size("before") == F.col("common")).alias("n_leaves"),
        twice.alias("saved"),
    )


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    An opening is the first ``depth`` turns of a conversation, each a role and
    a text; all share the one of depth 0.  ``n_convs`` conversations begin so,
    of which ``conv_id`` is the least.  ``parent_conv_id`` is the conv_id of the
    opening without its last turn.  ``n_children`` openings are one turn longer,
    and ``n_leaves`` of those that begin so, itself included, have no longer one.
    ``saved_tokens`` is what storing every opening once saves below and at this
    one, in bytes of UTF-8 text.  ``ends_sha256`` is the digest of the ids,
    rising and joined by commas, of the conversations that end here.

    Turns are taken in order of turn, then role; null turns come first, and
    repeated rows are repeated turns.  Null roles and texts are empty.
    ``conv_ids`` names the conversations if some have no turn.  Rows without a
    conv_id are one conversation, which is counted but not named.  Other columns
    are ignored.  An empty table gives an empty table.

    Equal conversations are one sequence before they are sorted.  Texts are
    hashed where they are read and never shuffled.  A task holds the hashes of
    one conversation's turns, and of one part of the distinct sequences.
    """
    steps = written(_steps(turns, conv_ids).select("conv_id", "steps", fingerprint("steps").alias("name")).select("*", "name.*").drop("name"), "conversation-steps")
    ids = steps.select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    members = ids.mapInArrow(_members, "a long, b long, n long, least long, ends string")
    distinct = steps.groupBy("a", "b").agg(F.first("steps").alias("steps"))
    sequences = written(distinct.join(members, ["a", "b"]).select("steps", "n", "least", "ends"), "conversation-sequences")
    trees = written(sequences.repartitionByRange("steps").sortWithinPartitions("steps").mapInArrow(_trees, _NODE), "conversation-trees")

    shared = trees.where("border").unionByName(_border_corrections(trees), allowMissingColumns=True)
    merged = shared.groupBy("a", "b", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
        *[F.max(c).alias(c) for c in ("ends", "parent_a", "parent_b")],
    )
    merged = written(merged, "conversation-borders")
    parents = merged.select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_id")
    )
    inner = trees.where("not border")
    below_border = merged.unionByName(inner.where("parent_on_border").select(merged.columns)).join(parents, ["parent_a", "parent_b", "depth"], "left")
    nodes = below_border.withColumnRenamed("parent_id", "parent_conv_id").unionByName(
        inner.where("not parent_on_border").select(*merged.columns, "parent_conv_id")
    )
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
