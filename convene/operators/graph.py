"""Connected components, and clusters of member records linked by shared addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import match_key
from convene.operators.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links(a, b)``.

    Nodes may have any type that Spark can order. Every node carries a label, at first
    its own id. In each round a node takes the smallest label among its neighbours, hands
    it on to the node that its old label names, and then jumps to its label's label.
    Handing labels on merges whole groups at a time, so a chain of n nodes takes about
    log n rounds. Rounds repeat until no label changes, each written to the shared
    checkpoint folder. Each node is one row and each link two; nothing is ever paired up
    within a component. Links with a null end are ignored.
    Returns ``node, component``, where ``component`` is the component's smallest node.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")
    )
    labels = materialize(labels)
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        seen = labels.join(near, "node")
        offers = seen.select("node", F.least("component", "near").alias("offer"), F.col("component").alias("old"))
        handed_on = seen.select(F.col("component").alias("node"), F.col("near").alias("offer"), F.lit(None).alias("old"))
        taken = offers.union(handed_on).groupBy("node").agg(F.min("offer").alias("mid"), F.max("old").alias("old"))
        target = taken.select(F.col("node").alias("mid"), F.col("mid").alias("next"))
        labels = materialize(taken.join(target, "mid").select("node", F.least("mid", "next").alias("component"), "old"))
        if labels.where(F.col("component") != F.col("old")).isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")


def address_clusters(current: DataFrame) -> DataFrame:
    """Cluster each list's records by shared addresses, over any number of steps.

    An address links each record that holds it, as primary or secondary address, to the
    smallest member id that holds it. So an address shared by very many records gives one
    link per record, not one per pair of records.
    Returns ``list_id, member_id, cluster_id, cluster_size``; ``cluster_id`` is
    the component's smallest member id.
    """
    addrs = F.array(match_key("email_address"), match_key(F.col("merge_fields")["EMAIL2"]))
    record = F.struct("list_id", "member_id")
    held = (
        current.select(record.alias("a"), "list_id", F.explode(addrs).alias("addr")).where(F.col("addr").isNotNull())
    )
    smallest = held.groupBy("list_id", "addr").agg(F.min("a").alias("b"))
    linked = connected_components(held.join(smallest, ["list_id", "addr"]).select("a", "b"))
    labels = (
        current.select("list_id", "member_id", record.alias("node"))
        .distinct()
        .join(linked, "node", "left")
        .select("list_id", "member_id", F.coalesce("component.member_id", "member_id").alias("cluster_id"))
    )
    sizes = labels.groupBy("list_id", "cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, ["list_id", "cluster_id"]).select("list_id", "member_id", "cluster_id", "cluster_size")
