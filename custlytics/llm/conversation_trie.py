"""What conversations share from their first turn on: a trie with totals per node.

A node is a distinct sequence of first turns, known by its digest. Every node belongs
to its member with the smallest id. Conversations are dealt into shards; a shard gives
each digest on its conversations' paths a slot without gaps, scatters what belongs to
them into flat arrays, and adds it up along an array of parent slots, deepest first.
Shards hold parts of the nodes near the root, so their sums are added at the end, and
no subtree, however common, has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlytics.llm.components import stored
from custlytics.llm.text_batches import mix

NODE = ["a", "b"]  # the two halves of a digest; both are 0 at the root
PARENT = ["parent_a", "parent_b"]
SHARD_ROWS = 250_000


def _chained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each turn together with all before it, from rows sorted by conversation and turn."""
    conversation, depth, digest = None, 0, bytes(16)
    for rows in batches:
        digests, depths = [], []
        for conv_id, turn in zip(rows["conv_id"].tolist(), rows["digest"].tolist()):
            if conv_id != conversation:
                conversation, depth, digest = conv_id, 0, bytes(16)
            parent, digest, depth = digest, hashlib.blake2b(digest + turn, digest_size=16).digest(), depth + 1
            digests.append(parent + digest)
            depths.append(depth)
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 4)
        yield pd.DataFrame({"conv_id": rows["conv_id"], "depth": np.array(depths, np.int64), **dict(zip(PARENT + NODE, halves.T)),
                            "chars": rows["chars"], "ends": rows["ends"]})


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and number of first turns, with digest, parent and whether it ends there."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    order = [F.col("turn").asc_nulls_first(), F.col("digest")]
    told = (turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", digest.alias("digest"), F.length(text).cast("long").alias("chars"))
            .withColumn("ends", F.lead("chars").over(Window.partitionBy("conv_id").orderBy(*order)).isNull())
            .sortWithinPartitions("conv_id", *order)
            .mapInPandas(_chained, "conv_id long, depth long, parent_a long, parent_b long, a long, b long, chars long, ends boolean"))
    silent = F.col("some").isNull()
    nothing = F.lit(0).cast("long")
    roots = conversations.join(turns.select("conv_id", F.lit(True).alias("some")).distinct(), "conv_id", "left").select(
        "conv_id", nothing.alias("depth"), F.lit(None).cast("long").alias("parent_a"), F.lit(None).cast("long").alias("parent_b"),
        nothing.alias("a"), nothing.alias("b"), nothing.alias("chars"), silent.alias("ends"))
    return told.union(roots)


def slots(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """A slot per row of ``digests``, numbered without gaps; one row of each slot; and the seed of the keys.

    Slots are the ranks of 64-bit keys. Where two digests share a key, another seed gives all new keys.
    """
    for seed in range(64):
        keys = slot_keys(digests, seed)
        known, first, slot = np.unique(keys, return_index=True, return_inverse=True)
        if (digests[first][slot] == digests).all():
            return slot, first, seed
    raise ValueError("no seed tells all digests apart")


def slot_keys(digests: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit key per digest."""
    halves = digests.view(np.uint64)
    return mix(halves[:, 0] + mix(halves[:, 1] + np.uint64(seed)))


def subtree_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Leaves and saved tokens below each node of a shard, from the part that belongs to its conversations."""
    digests = np.ascontiguousarray(rows[NODE].to_numpy(np.int64))
    slot, first, seed = slots(digests)
    nodes, depth = digests[first], rows["depth"].to_numpy()[first]
    leaves, saved = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    np.add.at(leaves, slot, rows["leaf"].to_numpy())
    np.add.at(saved, slot, rows["saved"].to_numpy())
    parents = np.ascontiguousarray(rows[PARENT].to_numpy(np.int64)[first])
    parent = np.searchsorted(slot_keys(nodes, seed), slot_keys(parents, seed))
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[:-1]:  # all but the root
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    return pd.DataFrame({"a": nodes[:, 0], "b": nodes[:, 1], "n_leaves": leaves, "saved_tokens": saved})


def _digests_of_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each node, from rows sorted by node and id; only the hash is kept in memory."""
    node, digest = None, None
    for rows in batches:
        done = []
        keys = rows[NODE].to_numpy(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])) if len(keys) else []
        ids = rows["conv_id"].tolist()
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            part = ",".join(map(str, ids[start:end]))
            if tuple(keys[start]) == node:
                part = "," + part
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = tuple(keys[start]), hashlib.sha256()
            digest.update(part.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null at the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (characters of each turn in the subtree that need not be
    stored or read again) and ``ends_sha256`` of the ids of the members that end there.

    Turns are ordered by number, null first, equal numbers by content; repeated turns
    count again. A null role or text is empty. ``conversations`` (conv_id) lists
    conversations that may have no turn; they end at the root. Turns without a conv_id
    are ignored, as are other columns. Without conversations there is no node.
    """
    listed = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    prefixes = stored(_prefixes(turns, listed.filter("conv_id IS NOT NULL").distinct()), "prefixes")
    same = [F.any_value(c).alias(c) for c in ["depth", *PARENT, "chars"]]
    nodes = stored(prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same), "nodes")
    children = nodes.filter("depth > 0").groupBy(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE)]).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "nodes")

    # A member that owns a node also owns what follows on its path, so only owners bring anything into a shard.
    owned = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"),
                         ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    shards = nodes.count() // SHARD_ROWS + 1
    paths = (prefixes.select("conv_id", "depth", *NODE, *PARENT).join(nodes.select("conv_id"), "conv_id", "left_semi")
             .join(owned, ["conv_id", "depth"], "left").fillna(0)
             .withColumn("shard", F.pmod(F.xxhash64("conv_id"), F.lit(shards))))
    sums = (paths.groupBy("shard").applyInPandas(subtree_sums, "a long, b long, n_leaves long, saved_tokens long")
            .groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))

    ends = (prefixes.filter("ends").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInPandas(_digests_of_ids, "a long, b long, ends_sha256 string"))
    parents = nodes.filter("n_children > 0").select(*[F.col(n).alias(p) for p, n in zip(PARENT, NODE)],
                                                    F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, NODE).join(ends, NODE, "left").join(parents, PARENT, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
