"""The conversation trie against a plain Python one, over many parts and odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cabwise.llm.prefix_trie import prefix_trie

_TURNS = "conv_id long, turn long, role string, text string, depth long, a long"


def turns_of(spark, rows):
    """Turns with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, 3, 4) for row in rows], _TURNS).repartition(4)


def _trie(rows, conv_ids=()):
    turns = defaultdict(list, {i: [] for i in conv_ids})
    for conv, turn, role, text in rows:
        turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, said in turns.items():
        path = tuple((role, text) for _, role, text in sorted(said))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p], digest(p)) for p, m in members.items()
    )


@pytest.fixture
def many_parts(spark):
    """Sort into more parts than there are openings, so that borders fall everywhere."""
    names = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _made_up_chats(seed, count):
    rng = random.Random(seed)
    rows = []
    for conv in range(count):
        for turn in range(rng.choice([0, 1, 2, 3, 5, 5, 12])):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["", "yes", "né", "no"]) if turn else "same start"))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_plain_python_whatever_the_parts(spark, many_parts, seed):
    rows = _made_up_chats(seed, 150)
    ids = spark.createDataFrame([(i,) for i in range(150)], "conv_id long")
    got = sorted(tuple(r) for r in prefix_trie(turns_of(spark, rows), ids).collect())
    assert got == _trie(rows, range(150))


def test_trie_of_odd_rows(spark):
    long_chat = [(5, turn, "user", "x" * (turn % 7)) for turn in range(3000)]
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, "", ""), (2, 3, "user", "a"), (3, 1, "use", "ra"), *long_chat]
    assert sorted((tuple(r) for r in prefix_trie(turns_of(spark, rows)).collect())) == _trie(rows)
    assert prefix_trie(turns_of(spark, rows[:0])).count() == 0
    nameless = prefix_trie(turns_of(spark, [(None, 0, "user", "a"), (4, 0, "user", "a")])).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in nameless) == [(0, 4, 2), (1, 4, 2)]
