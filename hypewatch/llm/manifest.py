"""A Merkle manifest of a table: one root for all rows, and for each row a proof that it is part of it.

The rows of each part of the table (of each language, say) are the leaves of a tree in
key order: runs of neighbouring nodes are hashed together until one node, the part's
root, remains. The roots of all parts form one more tree in the same way.

Proofs are found by pointer jumping. Each node knows the siblings on its way to its
parent. A self-join of the nodes puts two such segments together, so that each node then
sees twice as far up; the leaves jump along. The number of joins grows with the logarithm
of the tree's height, and no task ever holds a whole tree or level.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypewatch.session import materialize


def no_path() -> Column:
    return F.array().cast("array<struct<before: binary, after: binary>>")


def sha256(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts put together, in UTF-8."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes, so that neighbouring fields cannot be confused; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; the manifest's root if neither was changed."""
    def text(digests):
        return F.lower(F.hex(digests))

    return F.aggregate(proof, leaf, lambda node, run: sha256(text(run["before"]), node, text(run["after"])))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's to the root's, left to right."""
    return sha256(F.lower(F.hex(F.aggregate(proof, F.lit(b""), lambda done, run: F.concat(done, run["before"], run["after"])))))


def _place(leaves: DataFrame) -> DataFrame:
    """Add tree (a number for each ``part``), at (position in it, from 0) and n (its number of leaves).

    The rows are sorted over all tasks; only the table of where each part begins in each
    task goes through a window.
    """
    order = [F.asc_nulls_first("part"), F.asc_nulls_first("key"), F.asc("digest")]
    rows = materialize(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("i", F.monotonically_increasing_id()))
    task = F.shiftrightunsigned("i", 33)
    part = Window.partitionBy("part")
    before = F.sum("count").over(part.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = materialize(
        rows.groupBy("part", task.alias("task")).agg(F.min("i").alias("first"), F.count("*").alias("count"))
        .select(F.col("part").alias("of"), "task", (F.col("first") - F.coalesce(before, F.lit(0))).alias("zero"),
                F.min("first").over(part).alias("tree"), F.sum("count").over(part).alias("n")))
    return (rows.join(runs, F.col("part").eqNullSafe(F.col("of")) & (task == F.col("task")))
            .select(*leaves.columns, "tree", (F.col("i") - F.col("zero")).alias("at"), "n"))


def _grow(leaves: DataFrame, fan_out: int) -> tuple[DataFrame, DataFrame, int]:
    """All nodes that have a parent, with their siblings; the root of each tree; and the greatest height.

    ``leaves`` has columns tree, at, n and digest. A node is a struct (tree, level, at).
    """
    def name(level, at):
        return F.struct("tree", F.lit(level).alias("level"), at.cast("bigint").alias("at"))

    most, height = leaves.agg(F.max("n")).first()[0], 0
    nodes, links, roots = leaves.select("tree", "at", "n", "digest"), None, None
    while True:
        done = nodes.where("n = 1").select("tree", F.lit(height).alias("level"), "digest")
        roots = done if roots is None else roots.union(done)
        if most == 1:
            break
        run = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda x: x["digest"])
        runs = materialize(nodes.where("n > 1").groupBy("tree", F.floor(F.col("at") / fan_out).alias("up"))
                           .agg(F.ceil(F.max("n") / fan_out).alias("n"), run.alias("run")))
        before, after = F.slice("run", F.lit(1), F.col("i")), F.slice("run", F.col("i") + 2, F.lit(fan_out))
        found = (runs.select("tree", "up", "run", F.posexplode("run").alias("i", "digest"))
                 .select(name(height, F.col("up") * fan_out + F.col("i")).alias("node"), name(height + 1, F.col("up")).alias("up"),
                         F.array(F.struct(*[F.unhex(F.array_join(x, "")).alias(c) for x, c in ((before, "before"), (after, "after"))]))
                         .alias("path")))
        links = found if links is None else links.union(found)
        nodes = runs.select("tree", F.col("up").alias("at"), "n", sha256(F.array_join("run", "")).alias("digest"))
        most, height = math.ceil(most / fan_out), height + 1
    return links, roots, height


def _jump(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Lengthen the path of each row by that of the node it has reached."""
    further = nodes.select("node", F.col("path").alias("more"), F.col("up").alias("next"))
    kept = [c for c in rows.columns if c not in ("path", "up")]
    return (rows.join(further.withColumnRenamed("node", "reached"), F.col("up") == F.col("reached"), "left")
            .select(*kept, F.concat("path", F.coalesce("more", no_path())).alias("path"), F.col("next").alias("up")))


def prove(rows: DataFrame, part: str, key: str, leaf: str, fan_out: int = 2) -> DataFrame:
    """Columns row (a struct of all columns of ``rows``), subroot, root and proof for every row.

    ``leaf`` names the column with the digest of a row. Leaves are ordered by ``key``
    within each ``part``, parts by their value; NULL comes first, and rows with equal
    keys follow by digest. Every ``fan_out`` neighbouring nodes get a parent, the last
    ones of a level even if they are fewer; a single leaf is the root of its part. An
    empty table gives an empty result. A proof holds for each level the siblings
    ``before`` and ``after`` the node.
    """
    leaves = materialize(rows.select(F.col(part).alias("part"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
                                     F.struct("*").alias("row")))
    if leaves.isEmpty():
        return leaves.select("row", F.col("digest").alias("subroot"), F.col("digest").alias("root"), no_path().alias("proof"))
    leaves = materialize(_place(leaves))
    links, roots, height = _grow(leaves, fan_out)
    parts = leaves.where("at = 0").select("part", F.col("tree").alias("key")).join(roots, F.col("key") == F.col("tree"))
    tops = materialize(_place(parts.select(F.lit(0).alias("part"), F.col("part").alias("key"), "digest", F.col("key").alias("below"), "level"))
                       .withColumn("tree", F.lit(-1).cast("bigint")))
    above, root, more = _grow(tops, fan_out)
    root = root.first()["digest"]
    if above is not None:  # the leaves of the upper tree are the roots of the parts
        entry = tops.select(F.struct(F.col("below").alias("tree"), "level", F.lit(0).cast("bigint").alias("at")).alias("entry"),
                            F.struct("tree", F.lit(0).alias("level"), "at").alias("name"))
        above = above.join(entry, F.col("node") == F.col("name"), "left").select(F.coalesce("entry", "node").alias("node"), "up", "path")
        links = above if links is None else links.union(above)
    name = F.struct("tree", F.lit(0).alias("level"), "at")
    front = leaves.select("row", "tree", no_path().alias("path"), name.alias("up"))
    if links is not None:
        nodes, reach = materialize(links), 1
        front = _jump(front, nodes)
        while reach < height + more:
            # Leaves have climbed 2 * reach - 1 levels by now; only nodes on such levels are met again.
            reach *= 2
            met = F.expr(f"node.tree = -1 or node.level % {reach} = {reach - 1}")
            # Near the root, many leaves meet at few nodes. Written, such a table is known to be small and is sent to all tasks.
            nodes = materialize(_jump(nodes, nodes).where(met))
            front = _jump(materialize(front), nodes)
    subroots = materialize(tops.select(F.col("below").alias("tree"), F.col("digest").alias("subroot")))
    return front.join(subroots, "tree").select("row", "subroot", F.lit(root).alias("root"), F.col("path").alias("proof"))
