"""The trie of conversation prefixes: who shares a beginning, and what sharing it saves.

Conversations that begin with the same turns share the nodes of these turns.
Figures over whole subtrees come from an Euler tour: every node has an arc that
enters it and one that leaves it, the arcs form one list around the trie, and
what stands between a node's two arcs is its subtree.  The list is ranked in
Spark: neighbours are merged at random until few arcs are left, these are added
up, and the merged ones are put back in turn.  So neither the depth of the trie
nor the number of children of a node puts more rows into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.ordering import number_rows
from chainlens.llm.components import written

#: Arcs that one task adds up; longer lists are merged first.
SHORT_LIST = 50_000
#: Turns of one conversation whose running hashes one task computes in a row.
STRETCH = 1024
PREFIX = ["depth", "one", "two"]


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with two running hashes of its conversation, up to it (one, two) and before it.

    A prefix's hash combines the hashes of its turns and their places by
    exclusive or, so long conversations are hashed in stretches side by side.
    """
    rows = turns.select(
        "conv_id",
        "depth",
        F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("depth", "role", "text").alias("own_one"),
        F.xxhash64(F.lit("second"), "text", "depth", "role").alias("own_two"),
        F.floor((F.col("depth") - 1) / STRETCH).alias("stretch"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "stretch").agg(F.bit_xor("own_one").alias("one"), F.bit_xor("own_two").alias("two"))
    before = before.select(
        "conv_id",
        "stretch",
        F.coalesce(F.bit_xor("one").over(earlier), F.lit(0)).alias("from_one"),
        F.coalesce(F.bit_xor("two").over(earlier), F.lit(0)).alias("from_two"),
    )
    until = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.join(before, ["conv_id", "stretch"])
    for name in ("one", "two"):
        running = running.withColumn(name, F.col(f"from_{name}").bitwiseXOR(F.bit_xor(f"own_{name}").over(until)))
    return running.select(
        "conv_id", "depth", "bytes", "one", "two",
        F.col("one").bitwiseXOR(F.col("own_one")).alias("parent_one"),
        F.col("two").bitwiseXOR(F.col("own_two")).alias("parent_two"),
    )


def ends(reached: DataFrame) -> DataFrame:
    """For each prefix the digest of the conversations that end there, in ascending order.

    The ids run through the digest one by one in sorted order; a task holds one
    batch of them, however many conversations are the same.
    """
    last = reached.groupBy("conv_id").agg(F.max_by(F.struct(*PREFIX), "depth").alias("last")).select("last.*", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            columns = [*([value] for value in open_key), [digest.hexdigest()]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*PREFIX, "ends_sha256"])

        open_key, digest = None, None
        for batch in batches:
            keys = np.array([batch[name].to_numpy() for name in PREFIX])
            ids = batch["conv_id"].cast(pa.string()).to_pylist()
            cuts = np.r_[0, np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1, len(ids)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                key = keys[:, start].tolist() if stop > start else open_key
                if key != open_key:
                    if open_key is not None:
                        yield row()
                    open_key, digest = key, hashlib.sha256()
                elif stop > start:
                    digest.update(b",")
                digest.update(",".join(ids[start:stop]).encode())
        if open_key is not None:
            yield row()

    ordered = last.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "conv_id")
    return ordered.mapInArrow(run, "depth long, one long, two long, ends_sha256 string")


def heads(column: str, turn: int) -> Column:
    """A coin for each arc, thrown anew each turn."""
    return F.pmod(F.xxhash64(column, F.lit(turn)), F.lit(2)) == 0


def sums_to_end(arcs: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """For each arc of a list (id, next, leaves, saved), the sums of both values from it to the list's end.

    In each turn an arc whose coin shows heads takes in the next one if that
    shows tails: about a quarter of the arcs go.  A list of at most ``short``
    arcs is added up in one task; then the arcs taken in get their sums from
    those that followed them, turn by turn in reverse.
    """
    arcs = written(arcs, "tour")
    turns = []
    while arcs.count() > short:
        taken = arcs.where(~heads("id", len(turns))).select(*[F.col(c).alias(f"_{c}") for c in arcs.columns])
        joined = arcs.where(heads("id", len(turns))).join(taken, F.col("next") == F.col("_id"), "full")
        turns.append(written(joined, "tour"))
        alone, both = F.col("id").isNull(), F.col("id").isNotNull() & F.col("_id").isNotNull()

        def merged(name: str, with_both: Column) -> Column:
            return F.when(alone, F.col(f"_{name}")).when(both, with_both).otherwise(F.col(name)).alias(name)

        arcs = turns[-1].select(
            merged("id", F.col("id")), merged("next", F.col("_next")),
            *[merged(v, F.col(v) + F.col(f"_{v}")) for v in ("leaves", "saved")],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        ids = table["id"].to_numpy()
        order = np.argsort(ids)
        follows = table["next"].fill_null(-1).to_numpy()
        at = np.minimum(np.searchsorted(ids, follows, sorter=order), len(ids) - 1)
        jump = np.r_[np.where(follows >= 0, order[at], len(ids)), len(ids)]
        sums = np.array([np.r_[table[c].to_numpy(), 0] for c in ("leaves", "saved")])
        while (jump < len(ids)).any():
            sums, jump = sums + sums[:, jump], jump[jump]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sums[0, :-1]), pa.array(sums[1, :-1])], names=["id", "leaves", "saved"])

    sums = arcs.coalesce(1).mapInArrow(run, "id long, leaves long, saved long")
    for turn in reversed(turns):
        sums = written(sums, "tour")
        taken = turn.where("id is not null and _id is not null").select("_id", "_next", "_leaves", "_saved")
        back = taken.join(sums, F.col("_next") == F.col("id"), "left").select(
            F.col("_id").alias("id"), *[(F.col(f"_{v}") + F.coalesce(F.col(v), F.lit(0))).alias(v) for v in ("leaves", "saved")]
        )
        sums = sums.unionByName(back)
    return sums


def tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour of numbered nodes (place, depth, first, last, own_saved), one arc a row.

    Node n is entered by arc 2n and left by arc 2n + 1.  Children have
    consecutive places from ``first`` to ``last``.
    """
    enter, leave, nothing = 2 * F.col("place"), 2 * F.col("place") + 1, F.lit(0).cast("long")
    leaf = F.col("first").isNull()

    def arc(start: Column, rank: int, next_arc: Column, leaves: Column = nothing, saved: Column = nothing) -> Column:
        columns = {"id": start, "rank": F.lit(rank), "next": next_arc, "leaves": leaves, "saved": saved}
        return F.struct(*[column.alias(name) for name, column in columns.items()])

    arcs = F.array(
        arc(enter, 0, F.coalesce(2 * F.col("first"), leave), leaf.cast("long"), F.col("own_saved")),
        # To the next sibling, unless the parent knows this node as its last child.
        arc(leave, 1, F.when(F.col("depth") > 0, leave + 1)),
        arc(2 * F.col("last") + 1, 0, leave),
    )
    steps = nodes.select(F.explode(arcs).alias("arc")).select("arc.*").where("id is not null")
    chosen = steps.groupBy("id").agg(F.min(F.struct("rank", "next", "leaves", "saved")).alias("arc"))
    return chosen.select("id", "arc.next", "arc.leaves", "arc.saved")


def build_trie(turns: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """The trie of all conversations in ``turns``: conv_id, depth, role, text.

    ``depth`` counts a conversation's turns from 1 without gaps; a conversation
    without turns has a single row whose depth is NULL.  Turns are equal if role
    and text are, NULL being empty.  Rows without a conv_id are left out, other
    columns ignored, and an empty table has no nodes.

    Returns one row for each distinct prefix, the empty one included:
    conv_id, the least conversation that begins so; depth; parent_conv_id;
    n_convs; n_children; n_leaves, the prefixes below or equal that none
    continues; saved_tokens, the bytes not stored again in the subtree because
    conversations share their turns; and ends_sha256, the digest of the
    conversations with exactly these turns.
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")],
    )
    zero = F.lit(0).cast("long")
    starts = turns.select("conv_id").distinct().select(
        "conv_id", zero.alias("depth"), zero.alias("bytes"), zero.alias("one"), zero.alias("two"),
        F.lit(None).cast("long").alias("parent_one"), F.lit(None).cast("long").alias("parent_two"),
    )
    reached = written(prefixes(turns.where("depth is not null")).unionByName(starts), "prefixes")
    nodes = written(
        reached.groupBy(*PREFIX).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
            F.max("parent_one").alias("parent_one"), F.max("parent_two").alias("parent_two"),
        ),
        "nodes",
    )
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("one").alias("parent_one"), F.col("two").alias("parent_two"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    nodes = nodes.join(parents, ["depth", "parent_one", "parent_two"], "left")
    order = [F.col(c) for c in ("depth", "parent_conv_id", "conv_id")]
    nodes = written(number_rows(nodes, order, "place"), "nodes")

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("n_children")
    )
    nodes = nodes.join(children, ["depth", "conv_id"], "left").withColumn("own_saved", (F.col("n_convs") - 1) * F.col("bytes"))
    nodes = written(nodes.join(ends(reached), PREFIX, "left"), "nodes")

    # From entering a node to the list's end, less from leaving it to the end: its subtree.
    side = F.when(F.col("id") % 2 == 0, 1).otherwise(-1)
    subtree = sums_to_end(tour(nodes), short).groupBy(F.floor(F.col("id") / 2).alias("place")).agg(
        F.sum(side * F.col("leaves")).alias("n_leaves"), F.sum(side * F.col("saved")).alias("saved_tokens")
    )
    nothing = hashlib.sha256().hexdigest()
    return nodes.join(subtree, "place").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
