"""The prefix trie of all conversations, with totals over every subtree.

A node stands for a sequence of turns with which at least one conversation starts. It is known by two
64-bit sums over its turns, so conversations meet in it without comparing texts.

Totals over subtrees come from parallel tree contraction (Miller and Reif 1985), which takes about
log2(number of nodes) rounds however deep the trie is. Each round

* rakes: childless nodes are final; they add their totals to their parents and go;
* compresses: of the nodes with one child, those go that come before their neighbours of the same
  kind in a fixed order. The child moves up to the parent and carries the node's sums along.

Nodes that were compressed get their totals from their child's, in reverse order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import saved

NODE = ["a", "b"]


def prefixes(turns: DataFrame) -> DataFrame:
    """For every turn the node (``a``, ``b``) that it leads to, the node before it, and whether it is the last."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    rows = rows.withColumns({"depth": F.row_number().over(order), "is_last": F.lead(F.lit(1)).over(order).isNull()})
    rows = rows.withColumns({c: F.xxhash64(F.lit(c), "depth", "role", "text") for c in NODE})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    node = {c: F.bit_xor(c).over(so_far) for c in NODE}
    return rows.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.length("text").cast("long").alias("size"),
        "is_last",
        *[n.alias(c) for c, n in node.items()],
        *[n.bitwiseXOR(F.col(c)).alias(f"parent_{c}") for c, n in node.items()],
    )


def list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ``conv_id``s of each node, joined by commas.

    Sorting by range spreads a node with very many of them. Each task joins its stretch of the list,
    and one task per node then reads the stretches in order.
    """

    def stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame.assign(first=frame["conv_id"], ids=frame["conv_id"].astype(str))
            yield texts.groupby(NODE, as_index=False, sort=False).agg({"first": "first", "ids": ",".join})

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for frame in frames:
            done = []
            for a, b, ids in zip(frame["a"], frame["b"], frame["ids"]):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    order = [*NODE, "conv_id"]
    parts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    parts = parts.mapInPandas(stretches, "a long, b long, first long, ids string")
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInPandas(
        digests, "a long, b long, ends_sha256 string"
    )


def subtree_totals(tree: DataFrame, sums: list[str]) -> DataFrame:
    """``node`` and the sums of the columns ``sums`` over its subtree, itself included.

    ``tree`` has ``node``, ``parent`` (null for the one root), ``depth``, ``n_children`` and ``sums``.
    """
    carried = {f"carried_{c}": F.lit(0).cast("long") for c in sums}
    tree = tree.select("node", "parent", "depth", F.col("n_children").alias("children"), *sums).withColumns(carried)
    final, compressed = [], []
    while True:
        # Rake.
        given = tree.where("children = 0").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("raked"), *[F.sum(F.col(c) + F.col(f"carried_{c}")).alias(f"given_{c}") for c in sums]
        )
        after = tree.join(given, "node", "left").select(
            "node",
            "parent",
            "depth",
            (F.col("children") == 0).alias("is_final"),
            (F.col("children") - F.coalesce("raked", F.lit(0))).alias("children"),
            *[(F.col(c) + F.coalesce(f"given_{c}", F.lit(0))).alias(c) for c in sums],
            *carried,
        )
        after = saved(after, "raked-nodes")
        final.append(after.where("is_final").select("node", *sums))
        tree = after.where("NOT is_final").drop("is_final")
        if tree.isEmpty():
            break
        # Compress. Along a path, the order by the lowest set bit of the depth frees every other node.
        tree = tree.withColumns({
            "single": (F.col("children") == 1) & F.col("parent").isNotNull(),
            "place": F.shiftleft(F.col("depth").bitwiseAND(-F.col("depth")), 32) + F.col("depth"),
        })
        above = tree.where("single").select(F.col("node").alias("parent"), F.col("place").alias("place_above"))
        tree = tree.join(above, "parent", "left")
        before_parent = F.col("single") & F.coalesce(F.col("place") < F.col("place_above"), F.lit(True))
        after_parent = F.col("place_above").isNotNull() & (~F.col("single") | (F.col("place_above") < F.col("place")))
        below = tree.where(after_parent).select(
            F.col("parent").alias("node"), F.col("node").alias("child"), *[F.col(c).alias(f"child_{c}") for c in carried]
        )
        tree = tree.withColumn("may_go", before_parent).join(below, "node", "left")
        tree = saved(tree.withColumn("goes", F.col("may_go") & F.col("child").isNotNull()), "compressed-nodes")
        gone = tree.where("goes")
        compressed.append(gone.select("node", "child", *[(F.col(c) + F.col(f"child_carried_{c}")).alias(c) for c in sums]))
        moved = gone.select(
            F.col("node").alias("parent"),
            F.col("parent").alias("grandparent"),
            *[(F.col(c) + F.col(f"carried_{c}")).alias(f"passed_{c}") for c in sums],
        )
        tree = tree.where("NOT goes").join(moved, "parent", "left").select(
            "node",
            F.coalesce("grandparent", "parent").alias("parent"),
            "depth",
            "children",
            *sums,
            *[(F.col(f"carried_{c}") + F.coalesce(f"passed_{c}", F.lit(0))).alias(f"carried_{c}") for c in sums],
        )

    totals = final[0]
    for part in final[1:]:
        totals = totals.union(part)
    for part in reversed(compressed):
        of_child = totals.select(F.col("node").alias("child"), *[F.col(c).alias(f"below_{c}") for c in sums])
        expanded = part.join(of_child, "child").select("node", *[(F.col(c) + F.col(f"below_{c}")).alias(c) for c in sums])
        totals = totals.union(saved(expanded, "expanded-nodes"))
    return totals


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (``depth`` 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
    ``turn``, null first, then by role and text. A null role or text counts as empty, a repeated row
    as a turn of its own, and rows without ``conv_id`` don't count. ``conversations`` (``conv_id``) adds those without
    turns, which belong to the empty sequence only. Without any conversation there are no rows.

    Columns: ``conv_id``, the smallest of the conversations that start so, and ``n_convs``, their number;
    ``depth``; ``parent_conv_id``; ``n_children``; ``n_leaves``, the childless nodes of the subtree; ``saved_tokens``, the
    characters that storing the subtree's texts once saves; ``ends_sha256``, a digest of the
    conversations that end here.
    """
    rows = saved(prefixes(turns), "conversation-prefixes")
    everyone = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))
    silent = everyone.distinct().join(rows.where("depth = 1"), "conv_id", "left").select("conv_id", F.col("depth").isNull().alias("is_last"))
    zero = F.lit(0).cast("long")
    root = silent.select(
        "conv_id", zero.alias("depth"), zero.alias("size"), "is_last", zero.alias("a"), zero.alias("b"),
        F.lit(None).cast("long").alias("parent_a"), F.lit(None).cast("long").alias("parent_b"),
    )
    rows = saved(rows.union(root), "conversation-nodes")
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "size", "parent_a", "parent_b")],
    )
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    parents = nodes.select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    children = nodes.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(parents, ["parent_a", "parent_b"], "left").join(children, NODE, "left")
    nodes = saved(
        nodes.withColumns({
            "n_children": F.coalesce("n_children", zero),
            "n_leaves": F.col("n_children").isNull().cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("size"),
        }),
        "linked-nodes",
    )
    sums = ["n_leaves", "saved_tokens"]
    totals = subtree_totals(nodes, sums)
    return (
        nodes.drop(*sums)
        .join(totals, "node")
        .join(list_digests(rows.where("is_last")), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *sums,
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
