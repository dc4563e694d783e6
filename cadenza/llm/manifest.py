"""Merkle manifest of a dataset: a proof for each document that it belongs to a published root digest.

Documents of a source are the leaves of a tree whose nodes digest up to three children, and the roots of all sources
are the leaves of another such tree. Trees are worked off by time-forward processing: each node has a label, which
grows with the time at which its last descendant passes, and a priority queue ordered by label brings the digests of
children to their parent just when its turn comes. A sweep in the reverse order then brings proofs down to the leaves.

Trees are cut into blocks of a few levels. Within a block the queue holds a few digests for each level. What passes
from one block to another, a digest upwards or the end of a proof downwards, is a row that Spark sorts and spills, so
neither a source nor the whole manifest has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza.llm.ordering import map_groups, number_rows
from cadenza.session import cut_lineage

FAN = 3  # children of a node
LEVELS = 7  # of a block, which so has up to 3 ** 7 leaves

Proof = list[list[str | None]]  # per level, the digests of the node's run, with null in its own place


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value; ``-`` for a null."""
    texts = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while FAN**levels < leaves:
        levels += 1
    return levels


def sweep_up(leaves: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest at the top of ``leaves``, and every inner node as (level, place, digests of its children), by label."""
    queue: list[tuple[int, int, int, str]] = []  # the receiver's label (last leaf below it, level), the sender's place and digest
    nodes: list[tuple[int, int, list[str]]] = []
    top = leaves[0]

    def send(level: int, place: int, value: str) -> None:
        if level < levels:
            heappush(queue, ((place // FAN + 1) * FAN ** (level + 1) - 1, level + 1, place, value))

    for now, leaf in enumerate(leaves, 1):
        send(0, now - 1, leaf)
        # A node's turn comes when its last leaf has passed, or with the end of the leaves.
        while queue and (queue[0][0] < now or now == len(leaves)):
            last, level, place, _ = queue[0]
            children = []
            while queue and queue[0][:2] == (last, level):
                children.append(heappop(queue)[3])
            top = digest(children)
            nodes.append((level, place // FAN, children))
            send(level, place // FAN, top)
    return top, nodes


def sweep_down(leaves: int, nodes: list[tuple[int, int, list[str]]], end: Proof) -> list[Proof]:
    """The proofs of the ``leaves`` below ``nodes``; ``end`` is that of the top node, the last one."""
    proofs = {nodes[-1][:2] if nodes else (0, 0): end}
    for level, place, children in reversed(nodes):
        above = proofs.pop((level, place))
        for i in range(len(children)):
            proofs[level - 1, place * FAN + i] = [[*children[:i], None, *children[i + 1 :]], *above]
    return [proofs[0, i] for i in range(leaves)]


def block_levels(block: int, leaves: int, levels: int) -> int:
    """The height of a block. All blocks but a tree's last are full, so a first one that isn't full is alone."""
    return levels if block else height(leaves)


def with_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN**levels))


def layers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """``leaves`` (tree, place, digest), the tops of their blocks, the tops of these, and so on to one node a tree."""
    found = [leaves]
    kind = leaves.schema["tree"].dataType.simpleString()

    def top(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
        values = [r["digest"] for r in rows]
        yield (*key, sweep_up(values, block_levels(key[1], len(values), levels))[0])

    while found[-1].where("place > 0").head(1):
        nodes = with_blocks(found[-1], levels).select("tree", "block", "place", "digest")
        found.append(cut_lineage(map_groups(nodes, ["tree", "block"], ["place"], f"tree {kind}, place long, digest string", top)))
    return found


def deliver(nodes: DataFrame, tops: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their ``proof`` and ``subroot``; ``tops`` has those of the nodes one layer up."""
    messages = tops.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "subroot", "proof")
    rows = with_blocks(nodes, levels).unionByName(messages, allowMissingColumns=True)
    schema = StructType([*nodes.schema, *(messages.schema[c] for c in ("subroot", "proof"))])
    names = nodes.columns

    def prove(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
        above = next(rows)  # the message comes first
        rows = list(rows)
        inner = sweep_up([r["digest"] for r in rows], block_levels(key[1], len(rows), levels))[1]
        for row, proof in zip(rows, sweep_down(len(rows), inner, above["proof"]), strict=True):
            yield (*(row[n] for n in names), above["subroot"], proof)

    return map_groups(rows, ["tree", "block"], ["place"], schema, prove)


def prove_all(found: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Bring the proofs of the trees' tops down to their leaves, through all layers."""
    for nodes in reversed(found[:-1]):
        tops = deliver(nodes, tops, levels)
    return tops if len(found) > 1 else deliver(found[0], tops, levels)


def build_manifest(docs: DataFrame, fields: list[str], tree: str = "source", order: str = "doc_id", keep: tuple[str, ...] = (),
                   levels: int = LEVELS) -> DataFrame:
    """Per row of ``docs``: the ``keep`` columns, ``leaf``, ``subroot`` (of its ``tree``), ``root`` and ``proof``.

    ``leaf`` digests ``fields``. Leaves ascend by ``order``, nulls first, and those that tie by digest; trees ascend by
    name, that of rows without one first. A ``proof`` has the digests of each run from the leaf's to the last below the
    root, with null in the place of the own one. Repeated rows are leaves of their own. An empty table has no leaves. ``levels`` sets the height of the blocks, not the result.
    """
    rows = docs.select(F.col(tree).alias("tree"), F.col(order).alias("by"), leaf_digest(*fields).alias("digest"),
                       F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    leaves = cut_lineage(number_rows(rows, F.col("tree"), [F.col("by").asc_nulls_first(), F.col("digest")], "place").drop("by"))
    forest = layers(leaves, levels)
    subroots = forest[-1].select(F.lit(0).alias("tree"), "digest", F.col("tree").alias("name"))
    above = layers(cut_lineage(number_rows(subroots, F.col("tree"), [F.col("name").asc_nulls_first()], "place")), levels)
    top = above[-1].head()
    crown = docs.sparkSession.createDataFrame([(0, 0, None, [])], "tree int, place long, subroot string, proof array<array<string>>")
    proven = prove_all(above, crown if top else crown.limit(0), levels)
    tops = cut_lineage(proven.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof"))
    return prove_all(forest, tops, levels).select(
        *[F.col(f"kept.{c}") for c in keep], F.col("digest").alias("leaf"), "subroot", F.lit(top and top.digest).alias("root"), "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it is the manifest's if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda value, run: F.sha2(F.call_function("array_join", run, F.lit(""), value), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.flatten(proof), ""), 256)
