"""Link structures in the ledger: reversal chains and account clusters.

Both are iterative Spark jobs whose number of rounds grows with the logarithm
of the chain length or component diameter, not with the data: every round is
a join and an aggregate over the link table, and each round's result is
checkpointed so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerqc.session import materialize

log = logging.getLogger(__name__)

# Safety bound on rounds: 2**64 exceeds any chain length.
MAX_ROUNDS = 64

_ACTIVE, _DONE, _BAD = "active", "done", "bad"


def reversal_chain_roots(df: DataFrame, key: str = "entry_id", link: str = "reversal_of") -> DataFrame:
    """``entry_id, root_entry_id, depth`` for every entry that reverses another.

    Links are the distinct (entry, reversed entry) pairs; an entry with two or
    more targets is in conflict. Following links ends at an entry without a
    link (possibly absent from the table). Walks that meet a conflict or a
    cycle give NULL root and depth. Pointer doubling: each round every entry
    jumps to its target's target, so a chain of length d resolves in log2(d)
    rounds; entries still moving when no entry resolves any more lie on or lead
    into a cycle.
    """
    links = df.select(F.col(key).alias("node"), F.col(link).alias("target")).filter(
        F.col("node").isNotNull() & F.col("target").isNotNull()
    ).distinct()
    state = links.groupBy("node").agg(
        F.min("target").alias("ptr"),
        F.count(F.lit(1)).alias("_targets"),
    ).select(
        "node",
        "ptr",
        F.lit(1).cast("bigint").alias("dist"),
        F.when(F.col("_targets") > 1, F.lit(_BAD)).otherwise(F.lit(_ACTIVE)).alias("status"),
    )
    state = materialize(state)
    active = state.filter(F.col("status") == _ACTIVE).count()
    for _ in range(MAX_ROUNDS):
        if active == 0:
            break
        nxt = state.select(
            F.col("node").alias("ptr"),
            F.col("ptr").alias("n_ptr"),
            F.col("dist").alias("n_dist"),
            F.col("status").alias("n_status"),
        )
        stepped = state.join(nxt, on="ptr", how="left")
        moving = F.col("status") == _ACTIVE
        terminal = F.col("n_status").isNull()
        status = (
            F.when(~moving, F.col("status"))
            .when(terminal, F.lit(_DONE))
            .when(F.col("n_status") == _BAD, F.lit(_BAD))
            .otherwise(F.col("n_status"))
        )
        ptr = F.when(~moving | terminal, F.col("ptr")).otherwise(F.col("n_ptr"))
        dist = F.when(~moving | terminal, F.col("dist")).otherwise(F.col("dist") + F.col("n_dist"))
        state = materialize(stepped.select("node", ptr.alias("ptr"), dist.alias("dist"), status.alias("status")))
        still = state.filter(F.col("status") == _ACTIVE).count()
        if still == active:
            break
        active = still
    done = F.col("status") == _DONE
    return state.select(
        F.col("node").alias(key),
        F.when(done, F.col("ptr")).alias("root_entry_id"),
        F.when(done, F.col("dist")).cast("bigint").alias("depth"),
    )


def component_labels(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of the links: the smallest node of its component.

    Each pass points every node at its smallest neighbour, follows the pointers
    to their ends by doubling, and replaces nodes by those ends. Links inside a
    group vanish, so at least half of the nodes that still have links drop out
    per pass; passes go on until no link is left. All joins are between written
    tables, so the planner can split the rows of a node with many links.
    """
    edges = materialize(
        links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a <> b").distinct()
    )
    passes = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointers = _followed(
            materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select(
                "node", F.least("node", "to").alias("to")
            ))
        )
        passes.append(pointers)
        ends_a = pointers.select(F.col("node").alias("a"), F.col("to").alias("end_a"))
        ends_b = pointers.select(F.col("node").alias("b"), F.col("to").alias("end_b"))
        ends = edges.join(ends_a, "a").join(ends_b, "b").filter("end_a <> end_b")
        edges = materialize(
            ends.select(F.least("end_a", "end_b").alias("a"), F.greatest("end_a", "end_b").alias("b")).distinct()
        )
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    labels = passes.pop()
    while passes:
        later = labels.select(F.col("node").alias("to"), F.col("to").alias("end"))
        labels = materialize(
            passes.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
        )
    return labels.select("node", F.col("to").alias("component"))


def _followed(pointers: DataFrame) -> DataFrame:
    """``node, to`` with ``to`` moved along the pointers until it points at itself."""
    while True:
        onward = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
        moved = materialize(
            pointers.join(onward, "to").select(
                "node", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")
            )
        )
        if moved.filter("moved").isEmpty():
            return moved.select("node", "to")
        pointers = moved.select("node", "to")


def connected_components(
    df: DataFrame, src: str = "account_id", dst: str = "counterparty_id", node: str = "account_id"
) -> DataFrame:
    """``<node>, component_id, component_size``: undirected components, labelled by their smallest node.

    Nodes are every ``src`` and non-NULL ``dst``; each row with both is an edge.
    """
    labels = component_labels(df.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna())
    nodes = df.select(F.explode(F.array(src, dst)).alias("node")).dropna().distinct()
    named = materialize(
        nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component_id"))
    )
    sizes = materialize(named.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size")))
    return named.join(sizes, "component_id").select(F.col("node").alias(node), "component_id", "component_size")
