"""Graph jobs against brute-force walks and union-find on built and real links."""

from __future__ import annotations

import os

import pytest

from ledgerqc.operators import graph
from ledgerqc.plans import table_jobs as tj
from tests.conftest import data_root


def walk_roots(pairs):
    targets = {}
    for a, b in set(pairs):
        if a is None or b is None:
            continue
        targets.setdefault(a, set()).add(b)
    out = {}
    for start in targets:
        seen, node, depth = {start}, start, 0
        root = None
        while True:
            nxt = targets.get(node)
            if nxt is None:
                root = node
                break
            if len(nxt) > 1:
                break
            node = next(iter(nxt))
            depth += 1
            if node in seen:
                break
            seen.add(node)
        out[start] = (root, depth if root is not None else None)
    return out


def union_find(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        for v in (a, b):
            if v is not None:
                parent.setdefault(v, v)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {v: (c, sizes[c]) for v, c in comp.items()}


def test_reversal_chains_on_built_links(spark):
    # Made-up links: a chain 1<-2<-3<-4, a conflict at 10, a cycle 20<->21, a self-loop 30,
    # an entry leading into the cycle (22), and repeated rows.
    pairs = [(2, 1), (3, 2), (4, 3), (4, 3), (10, 11), (10, 12), (13, 10), (20, 21), (21, 20),
             (22, 20), (30, 30), (40, None), (None, 5), (50, 49)]
    df = spark.createDataFrame(pairs, "entry_id bigint, reversal_of bigint")
    got = {r["entry_id"]: (r["root_entry_id"], r["depth"]) for r in graph.reversal_chain_roots(df).collect()}
    assert got == walk_roots(pairs)
    assert got[4] == (1, 3)


def test_reversal_chains_on_ledger(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = spark.read.parquet(os.path.join(folder, "ledger_entries.parquet")).select("entry_id", "reversal_of").collect()
    want = walk_roots([(r[0], r[1]) for r in rows])
    got = {r["entry_id"]: (r["root_entry_id"], r["depth"]) for r in tj.reversal_roots(spark, folder).collect()}
    assert got == want


def test_components_on_built_edges(spark):
    # Made-up accounts: a hub 1 with spokes, a long path 100..140, an isolated account, self edge.
    pairs = [(1, s) for s in range(2, 30)] + [(100 + i, 101 + i) for i in range(40)] + [(500, None), (600, 600), (29, 2)]
    df = spark.createDataFrame(pairs, "account_id bigint, counterparty_id bigint")
    got = {r["account_id"]: (r["component_id"], r["component_size"]) for r in graph.connected_components(df).collect()}
    assert got == union_find(pairs)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_components_on_ledger(spark, dataset):
    folder = os.path.join(data_root(), dataset)
    rows = spark.read.parquet(os.path.join(folder, "ledger_entries.parquet")).select(
        "account_id", "counterparty_id"
    ).collect()
    want = union_find([(r[0], r[1]) for r in rows])
    got = {r["account_id"]: (r["component_id"], r["component_size"]) for r in tj.account_clusters(spark, folder).collect()}
    assert got == want
