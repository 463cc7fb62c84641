"""Connected components over a bipartite (node, key) graph, on Spark.

Nodes sharing a key are linked; components are the transitive closure.  Keys can be long texts, so each is
first replaced by the smallest node that has it: keys that share this node are linked anyway.  Each
round is two partial aggregations over the edge table:

1. every key takes the smallest label among its nodes;
2. every node takes the smallest label among its keys, or its label's own label
   if that is smaller (pointer jumping), which shortens long chains.

Labels only decrease and always name a node of the same component, so the loop
ends when no label changes; the component id is its smallest node.  Labels are
checkpointed each round to keep the lineage short and survive lost executors.
A key or component that holds a third of all nodes is no oversized group: its
rows are pre-aggregated, and spread over many tasks where they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.operators.joins import count_rows, hot_keys, join_hot_spread
from ticketscope.sources.writers import checkpoint_dir


def key_links(edges: DataFrame) -> DataFrame:
    """(n, k) for each node `n` and the smallest node `k` that shares a key with it; keys of one node give none."""
    keys = edges.groupBy("k").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.count(F.lit(1)).alias("rows"))
    shared = keys.where("least < most").select("k", "least", "rows").checkpoint(eager=True)
    linked = join_hot_spread(edges, shared.select("k", "least"), ["k"], hot_keys(shared, ["k"]), "n")
    return linked.select("n", F.col("least").alias("k")).distinct()


def connected_components(
    edges: DataFrame, node: str = "node", key: str = "key", nodes: DataFrame | None = None
) -> DataFrame:
    """(node, component) for every node; component = smallest node id.

    `nodes` (one `node` column) adds nodes that have no key; by default the
    nodes are those found in `edges`.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    given = edges.select(F.col(node).alias("n"), F.col(key).alias("k"))
    e = key_links(given).checkpoint(eager=True)
    hot = hot_keys(count_rows(e, "k"), ["k"]).checkpoint(eager=True)
    labels = e.groupBy("n").agg(F.min("k").alias("l")).checkpoint(eager=True)
    while True:
        key_min = e.join(labels, "n").groupBy("k").agg(F.min("l").alias("kl"))
        via_keys = join_hot_spread(e, key_min, ["k"], hot, "n").groupBy("n").agg(F.min("kl").alias("l1"))
        jump = labels.select(F.col("n").alias("l"), F.col("l").alias("jl"))
        jumped = (
            join_hot_spread(labels, jump, ["l"], hot_keys(count_rows(labels, "l"), ["l"]), "n")
            .join(via_keys, "n", "left")
            .select("n", F.least("l", "jl", "l1").alias("new"), "l")
            .select("n", F.col("new").alias("l"), (F.col("new") < F.col("l")).alias("changed"))
            .checkpoint(eager=True)
        )
        # Labels never grow, so the loop is done once no label went down.
        changed = jumped.where("changed").limit(1).count()
        labels = jumped.select("n", "l")
        if changed == 0:
            break
    # Nodes that share no key are components of their own.
    all_nodes = given.select("n") if nodes is None else nodes.select(F.col(node).alias("n"))
    found = all_nodes.distinct().join(labels, "n", "left")
    return found.select(F.col("n").alias(node), F.coalesce("l", "n").alias("component"))


def requester_identity_clusters(staged_tickets: DataFrame, is_staff: F.Column) -> DataFrame:
    """Tickets grouped into requester identities linked by equal email or name.

    `is_staff` flags rows whose email is on a staff domain; their names do not
    link (staff type the investor's name).  Null emails count as non-staff.
    """
    rows = staged_tickets.select(
        "ticket_id", "requester_email", "requester_name_norm", F.coalesce(is_staff, F.lit(False)).alias("__staff")
    )
    by_email = rows.where(F.col("requester_email").isNotNull()).select(
        "ticket_id", F.concat(F.lit("e:"), F.col("requester_email")).alias("key")
    )
    by_name = rows.where(F.col("requester_name_norm").isNotNull() & ~F.col("__staff")).select(
        "ticket_id", F.concat(F.lit("n:"), F.col("requester_name_norm")).alias("key")
    )
    edges = by_email.unionByName(by_name)
    # Tickets with no usable key still form a component of their own.
    comp = connected_components(edges, "ticket_id", "key", nodes=rows.select("ticket_id"))
    sizes = count_rows(comp, "component")
    sized = join_hot_spread(comp, sizes, ["component"], hot_keys(sizes, ["component"]), "ticket_id")
    return sized.select("ticket_id", F.col("component").alias("identity_id"), F.col("rows").alias("identity_size"))
