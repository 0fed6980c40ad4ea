"""Read plans against the least load that the copies allow, found over all sets of nodes."""

import collections
import itertools
import random

import pytest

from lakeworks.operators.balance import assign_evenly
from lakeworks.plans.read_plan import hdfs_read_plan


def unavoidable_load(blocks):
    nodes = sorted({n for _, _, copies in blocks for n in copies})
    sets = (set(s) for k in range(1, len(nodes) + 1) for s in itertools.combinations(nodes, k))
    return max(sum(size for _, size, copies in blocks if set(copies) <= s) / len(s) for s in sets)


def spread_copies(rng):
    return [(i, rng.choice([128, 128, 128, rng.randint(0, 127)]), rng.sample("abcdefgh", 3)) for i in range(400)]


def two_full_nodes(rng):
    return [(i, 100, ["a", "b"] if i % 2 else rng.sample("abcdefgh", 3)) for i in range(400)]


def chain(rng):
    """Node a can only pass blocks to b, b to c and so on, and everything starts near a."""
    pairs = ["ab"] * 300 + ["bc", "cd", "de", "ef"] * 60
    return [(i, 10, list(pair)) for i, pair in enumerate(pairs)]


@pytest.mark.parametrize("make", [spread_copies, two_full_nodes, chain])
def test_no_node_reads_far_more_than_it_must(spark, make):
    blocks = make(random.Random(5))
    plan = dict(assign_evenly(spark.createDataFrame(blocks, "id long, size long, at array<string>"), "id", "size", "at").collect())
    loads = collections.Counter()
    for i, size, copies in blocks:
        assert plan[i] in copies
        loads[plan[i]] += size
    assert len(plan) == len(blocks)
    assert max(loads.values()) <= 1.1 * unavoidable_load(blocks) + max(size for _, size, _ in blocks)


def test_blocks_without_copies_and_odd_sizes(spark):
    rows = [(1, -5, ["a", None, "a"]), (2, 7, []), (3, 7, None), (4, 7, [None]), (5, 0, ["b"])]
    frame = spark.createDataFrame(rows, "id long, size long, at array<string>")
    assert dict(assign_evenly(frame, "id", "size", "at").collect()) == {1: "a", 5: "b"}
    assert assign_evenly(frame.where("id = 2"), "id", "size", "at").collect() == []


def test_plan_covers_every_block_and_beats_the_first_copy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    blocks = {r.block_id: r for r in spark.read.parquet(f"{tables}/hdfs_blocks.parquet").collect()}
    plan = hdfs_read_plan(spark, tables).collect()
    assert sorted(r.block_id for r in plan) == sorted(blocks)
    planned, first = collections.Counter(), collections.Counter()
    for r in plan:
        copies = [n for n in blocks[r.block_id].datanodes if n is not None]
        assert (r.node in copies) if copies else r.node is None
        if copies:
            planned[r.node] += blocks[r.block_id].length
            first[copies[0]] += blocks[r.block_id].length
    assert max(planned.values()) < max(first.values())
