"""Merkle manifest of a table: one root hash for all rows, with a proof for each row.

Rows are leaves. Each group of rows (such as a source) is a tree in which every three
consecutive nodes have one parent; the roots of all groups form one more tree. Trees are cut
into aligned blocks of ``3 ** levels`` nodes, so that one task hashes one block at a time and
only block roots go on. A changed row makes a new version of its block that shares all nodes
but the ancestors of that row; the version continues upwards with the block's stored siblings.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.graph import stored

FAN = 3
LEVELS = 6
SIBLINGS = "array<struct<before:string,after:string>>"


def join_hash(parts) -> str:
    """Lowercase hex SHA-256 of texts on end."""
    return sha256("".join(parts).encode()).hexdigest()


class Node:
    """A node that never changes; versions of a tree share the nodes they have in common."""

    __slots__ = ("digest", "children")

    def __init__(self, digest: str | None = None, children: tuple[Node, ...] = ()):
        self.digest = digest or join_hash(c.digest for c in children)
        self.children = children


def build(leaves: list[str], total: int, levels: int) -> tuple[Node, int]:
    """The root over one block and its height, in a tree that has ``total`` nodes at this level.

    A block that holds its whole tree ends at a single node; any other has all its levels.
    """
    nodes, height = [Node(x) for x in leaves], 0
    while height < levels and (len(nodes) > 1 or total > FAN ** levels):
        nodes = [Node(children=tuple(nodes[i:i + FAN])) for i in range(0, len(nodes), FAN)]
        height += 1
    return nodes[0], height


def replaced(node: Node, height: int, place: int, leaf: str) -> Node:
    """A version with another leaf: copies its ancestors and shares everything else."""
    if not height:
        return Node(leaf)
    i, below = divmod(place, FAN ** (height - 1))
    own = node.children
    return Node(children=(*own[:i], replaced(own[i], height - 1, below, leaf), *own[i + 1:]))


def siblings(node: Node, height: int, place: int) -> list[dict[str, str]]:
    """What stands before and after a leaf's ancestor at each level, lowest level first."""
    out = []
    for h in range(height - 1, -1, -1):
        i, place = divmod(place, FAN ** h)
        digests = [c.digest for c in node.children]
        out.append({"before": "".join(digests[:i]), "after": "".join(digests[i + 1:])})
        node = node.children[i]
    return out[::-1]


def climb(digest: str, steps: list[dict[str, str]]) -> str:
    """The root that follows from a node's hash and its siblings."""
    for step in steps:
        digest = join_hash((step["before"], digest, step["after"]))
    return digest


def encoded(column: str) -> Column:
    """Byte count, colon and value; a dash for null."""
    value = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_hash(columns: list[str]) -> Column:
    return F.sha2(F.concat(*map(encoded, columns)), 256)


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``place`` in the order within each tree and its size ``total``, without a task per tree.

    Rows are sorted by ranges; then only the counts of each tree in each range are summed up.
    """
    rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("line", F.monotonically_increasing_id()), name)
    part = F.shiftright("line", 33).alias("part")
    tree = Window.partitionBy("tree")
    counts = (rows.groupBy("tree", part).agg(F.min("line").alias("first"), F.count("*").alias("n"))
              .withColumn("shift", F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first"))
              .withColumn("total", F.sum("n").over(tree)).drop("n", "first"))
    return (rows.withColumn("part", part).join(counts, ["tree", "part"])
            .withColumn("place", F.col("line") + F.col("shift")).drop("line", "part", "shift"))


def _blocks(nodes: DataFrame, payload: list[str], levels: int, name: str) -> DataFrame:
    """One row per aligned block: (tree, block, total, nodes in order)."""
    size = FAN ** levels
    return stored(nodes.groupBy("tree", F.expr(f"place div {size}").alias("block"))
                  .agg(F.first("total").alias("total"),
                       F.sort_array(F.collect_list(F.struct("place", "digest", *payload))).alias("nodes")), name)


def _roots(levels: int, batches):
    for batch in batches:
        blocks = batch.select(["total", "nodes"]).to_pylist()
        roots = [build([x["digest"] for x in b["nodes"]], b["total"], levels)[0].digest for b in blocks]
        yield pa.RecordBatch.from_arrays(
            [batch["tree"], batch["block"], pa.array([-(-b["total"] // FAN ** levels) for b in blocks], pa.int64()),
             pa.array(roots, pa.string())], names=["tree", "place", "total", "digest"])


def _grow(nodes: DataFrame, payload: list[str], levels: int, name: str) -> tuple[DataFrame, list[DataFrame]]:
    """Hash upwards until each tree is one node: (tree, place, total, digest), and the blocks of each step."""
    steps = []
    while True:
        steps.append(_blocks(nodes, payload if not steps else [], levels, f"{name}-blocks"))
        nodes = stored(steps[-1].select("tree", "block", "total", F.transform("nodes", lambda x: F.struct(x["digest"].alias("digest"))).alias("nodes"))
                       .mapInArrow(partial(_roots, levels), "tree string, place long, total long, digest string"),
                       f"{name}-roots")
        if nodes.where("total > 1").isEmpty():
            return nodes, steps


def _descend(levels: int, batches):
    """Give each node of a block the siblings on its way to the root."""
    for batch in batches:
        out = []
        for block in batch.to_pylist():
            root, height = build([x["digest"] for x in block["nodes"]], block["total"], levels)
            out += [{"tree": block["tree"], "place": x["place"], "subroot": block["subroot"], "root": block["root"],
                     "above": siblings(root, height, x["place"] % FAN ** levels) + block["above"]} for x in block["nodes"]]
        yield from pa.Table.from_pylist(out, pa.schema([
            ("tree", pa.string()), ("place", pa.int64()), ("subroot", pa.string()), ("root", pa.string()),
            ("above", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))])).to_batches()


def _prove(levels: int, batches):
    """Proof of each row, and the root that follows once the changed rows have changed."""
    for batch in batches:
        for block in batch.to_pylist():
            root, height = build([x["digest"] for x in block["nodes"]], block["total"], levels)
            out = []
            for x in block["nodes"]:
                place, above = x["place"] % FAN ** levels, block["above"]
                own = siblings(root, height, place)
                folded = climb(x["digest"], own) if x["changed"] is None else \
                    replaced(root, height, place, x["changed"]).digest
                folded = climb(folded, above)
                out.append((x["key"], x["digest"], block["subroot"], block["root"],
                            join_hash(s for step in own + above for s in (step["before"], step["after"])),
                            folded, folded == block["root"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), *[pa.string()] * 5, pa.bool_()])],
                names=["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def manifest(rows: DataFrame, columns: list[str], current: dict[str, str] | None = None,
             key: str = "doc_id", group: str = "source", levels: int = LEVELS) -> DataFrame:
    """Hash all rows into one root, and check each row's present state against it.

    ``columns`` are hashed, in this order. ``current`` names, for columns that may have changed
    since, the columns that hold their present values. Returns per row its key, ``leaf`` hash,
    ``subroot`` of its group, ``root``, ``proof_sha256`` (hash of the siblings on its way to the
    root), ``folded_root`` (the root that follows from the row's present values and these
    siblings) and ``verified`` (whether that is the root).

    Within a group, rows stand in order of the key; null comes first, rows that share a key are
    ordered by their hash. Null is a group of its own, before the others. Other columns play no
    part. An empty table has no rows and no root.
    """
    own, now = leaf_hash(columns), leaf_hash([(current or {}).get(c, c) for c in columns])
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                         F.col(key).cast("long").alias("key"), own.alias("digest"), now.alias("now"))
    leaves = leaves.select("tree", "key", "digest", F.when(F.col("now") != F.col("digest"), F.col("now")).alias("changed"))
    groups, steps = _grow(_numbered(leaves, ["key", "digest"], "leaves"), ["key", "changed"], levels, "group")
    tops = groups.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = stored(_numbered(tops, ["name"], "tops"), "tops-placed")
    whole, upper = _grow(tops, [], levels, "top")

    # Downwards: each block learns the siblings above it, first among the groups, then within them.
    schema = f"tree string, place long, subroot string, root string, above {SIBLINGS}"
    above = whole.select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"),
                         F.array().cast(SIBLINGS).alias("above"))

    def lower(blocks: DataFrame) -> DataFrame:
        return blocks.join(above.withColumnRenamed("place", "block"), ["tree", "block"])

    for blocks in reversed(upper):
        above = lower(blocks).mapInArrow(partial(_descend, levels), schema)
    above = stored(above.join(tops.select("place", "name", "digest"), "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "above"), "above")
    for blocks in reversed(steps[1:]):
        above = stored(lower(blocks).mapInArrow(partial(_descend, levels), schema), "above")
    return (lower(steps[0]).mapInArrow(
        partial(_prove, levels), "key long, leaf string, subroot string, root string, proof_sha256 string, "
                                 "folded_root string, verified boolean")
            .withColumnRenamed("key", key))
