"""Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each row.

The rows of a group are the leaves of a binary tree, in order; a node is the SHA-256 of its
children's digests.  The groups' roots are the leaves of one more tree.  Builders work on
aligned blocks of leaves.  Each appends its nodes to a log as they are complete, which is
their postorder, and passes its block's root on to the builders of the next level.  Where a
node stands in a log follows from the sizes of the subtrees before it, so the siblings on a
leaf's way to the root are read from the log without a search.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copyproof.llm.places import numbered
from copyproof.session import work_dir

#: A digest is stored as the text of its hexadecimal digits, as that is what is hashed.
DIGITS = 64
PROOF = "array<struct<left: boolean, digest: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns' values as text, each with its length in bytes; a missing value is ``-``."""
    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to; the row is proven if it equals the known root."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(
        F.when(s["left"], F.concat(s["digest"], node)).otherwise(F.concat(node, s["digest"])), 256))


def append_log(leaves: list[bytes], height: int) -> bytes:
    """Digests of all nodes of a tree of this height, in the order in which they are complete."""
    log: list[bytes] = []

    def parent(*children: bytes) -> bytes:
        log.append(sha256(b"".join(children)).hexdigest().encode())
        return log[-1]

    waiting: dict[int, bytes] = {}
    for i, node in enumerate(leaves):
        log.append(node)
        level = 0
        while level < height and i >> level & 1:
            node, level = parent(waiting.pop(level), node), level + 1
        waiting[level] = node
    last = None
    for level in range(height):  # No more leaves: what still waits is all that its parent gets.
        children = [x for x in (waiting.pop(level, None), last) if x]
        last = parent(*children) if children else None
    return b"".join(log)


def log_places(level: int, nodes: np.ndarray, leaves: int) -> np.ndarray:
    """Where the log of a tree with so many leaves has these nodes of a level: after all subtrees before them and their own."""
    start = nodes << level
    own = np.minimum(1 << level, leaves - start)
    before = 2 * start - np.bitwise_count(start)
    return before + sum((own + (1 << k) - 1) >> k for k in range(level + 1)) - 1


def siblings(log: bytes, leaves: int, height: int) -> tuple[np.ndarray, np.ndarray]:
    """For each leaf and level: whether the sibling is on the left, and its digest, empty without a sibling."""
    nodes, at = np.frombuffer(log, f"S{DIGITS}"), np.arange(leaves)
    left, digests = np.zeros((leaves, height), bool), np.zeros((leaves, height), f"S{DIGITS}")
    for level in range(height):
        other = (at >> level) ^ 1
        there = other << level < leaves
        left[:, level] = other < at >> level
        digests[there, level] = nodes[log_places(level, other[there], leaves)]
    return left, digests


def _logs(nodes: DataFrame, bits: int, path: str) -> DataFrame:
    """One row for each aligned block of ``2 ** bits`` nodes of a tree: its log and, as ``digest``, its root."""
    def build(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        digests = block.sort_by("at").column("digest").cast(pa.binary()).to_pylist()
        total = block.column("total")[0].as_py()
        height = min(bits, (total - 1).bit_length())
        log = append_log(digests, height)
        return pa.table({"tree": [key[0].as_py()], "at": pa.array([key[1].as_py()], pa.int64()),
                         "total": pa.array([-(-total >> bits)], pa.int64()), "height": pa.array([height], pa.int32()),
                         "leaves": pa.array([len(digests)], pa.int32()), "digest": [log[-DIGITS:].decode()], "log": [log]})

    blocks = nodes.select("tree", "at", "total", "digest").groupBy("tree", F.shiftright("at", bits).alias("block"))
    blocks.applyInArrow(build, "tree string, at long, total long, height int, leaves int, digest string, log binary").write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def _with_proofs(nodes: DataFrame, blocks: DataFrame, bits: int) -> DataFrame:
    """The nodes with their proofs: their siblings within their block, then the block's own proof."""
    schema = nodes.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(PROOF).alias("proof")).schema

    def prove(own: pa.Table, block: pa.Table) -> pa.Table:
        found = block.to_pylist()[0]
        left, digests = siblings(found["log"], found["leaves"], found["height"])
        at, above = own.column("at").to_numpy() & (1 << bits) - 1, found["proof"]
        shape = len(at), len(above)
        left = np.hstack([left[at], np.broadcast_to(np.array([s["left"] for s in above], bool), shape)])
        digests = np.hstack([digests[at], np.broadcast_to(np.array([s["digest"] for s in above], f"S{DIGITS}"), shape)])
        steps = pa.StructArray.from_arrays([pa.array(left.ravel()), pa.array(digests.ravel()).cast(pa.string())], ["left", "digest"])
        ends = pa.array(np.arange(len(at) + 1) * left.shape[1], pa.int32())
        for name in ("subroot", "root"):
            own = own.append_column(name, pa.array([found[name]] * len(at), pa.string()))
        return own.append_column("proof", pa.ListArray.from_arrays(ends, steps))

    return (nodes.groupBy("tree", F.shiftright("at", bits)).cogroup(blocks.groupBy("tree", "at"))
            .applyInArrow(prove, schema))


def merkle_proofs(leaves: DataFrame, order: str, group: str | None = None, digest: str = "leaf", bits: int = 12) -> DataFrame:
    """All rows and columns of ``leaves`` with ``subroot``, the root of their group, ``root``, that of all, and ``proof``.

    The leaves of a group ascend by ``order``, missing values first, equal ones by digest; the groups ascend by
    the bytes of their name, a missing one first.  A proof has one step for each level: the sibling's digest and
    whether it stands on the left; it is empty where a node is alone.  Columns named like the results are replaced.
    No row, no root.  Rows pass through two shuffles, so leave out large columns.  Blocks hold ``2 ** bits`` leaves.
    """
    folder = work_dir(leaves.sparkSession, "manifest")
    columns = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")) if group else F.lit("")
    rows = leaves.select(F.struct(*[f"`{c}`" for c in columns]).alias("row"), tree.alias("tree"),
                         F.col(order).alias("key"), F.col(digest).alias("digest"))
    rows = numbered(rows, "tree", ["key", "digest"], f"{folder}/rows").drop("key")
    levels = [_logs(rows, bits, f"{folder}/0")]
    while (levels[-1].agg(F.max("total")).first()[0] or 0) > 1:
        levels.append(_logs(levels[-1], bits, f"{folder}/{len(levels)}"))

    tops = levels[-1].select("tree", F.col("digest").alias("subroot"))
    if group:
        tops = merkle_proofs(tops.withColumnRenamed("subroot", "top"), "tree", digest="top", bits=bits).select(
            "tree", F.col("top").alias("subroot"), "root", "proof")
    else:
        tops = tops.withColumns({"root": F.col("subroot"), "proof": F.array().cast(PROOF)})
    proven = levels[-1].join(tops, "tree")
    for nodes in [*levels[-2::-1], rows]:
        proven = _with_proofs(nodes, proven, bits)
    return proven.select("row.*", "subroot", "root", "proof")
