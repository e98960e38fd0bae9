"""A Merkle manifest of a table: one digest that vouches for every row, with a proof for each.

Every row is a leaf. The leaves of a group (such as a source) form a tree of their own, in the
order of their ids, and the groups' roots form one more tree, whose root stands for the table.

1. Leaves are put in order by a range partitioning, and numbered from counts per task, so that
   no group is ever sorted in one task.
2. Levels are built one after another and kept as rows of nodes that name their parent.
3. A recursive query climbs from each run of sibling leaves to the root. On its way it appends
   the siblings of the nodes that it passes, and folds the digest of every leaf of the run with
   them. Leaves of one run have the same way up, so they climb together.

A row that was altered since the manifest was made folds to another root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.support import broadcast_if_small, shared_table

DIGEST = 64  # characters of a SHA-256 digest as text
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB_SQL = f"""
WITH RECURSIVE climb (run, parent, slot, folded, siblings, subroot, root) AS (
  SELECT run, parent, slot, folded, '', subroot, digest FROM {{runs}}
  UNION ALL
  SELECT c.run, n.parent, n.slot,
         transform(c.folded, d -> sha2(concat(left(n.children, {DIGEST} * c.slot), d,
                                              substr(n.children, {DIGEST} * (c.slot + 1) + 1)), 256)),
         concat(c.siblings, left(n.children, {DIGEST} * c.slot), substr(n.children, {DIGEST} * (c.slot + 1) + 1)),
         coalesce(c.subroot, n.subroot), n.digest
  FROM climb c JOIN {{nodes}} n ON c.parent = n.node
)
SELECT run, folded, siblings, subroot, root FROM climb WHERE parent IS NULL
"""


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row's values in order: each as its UTF-8 length, ``:`` and text; null as ``-``."""
    texts = [c.cast("string") for c in columns]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(s, F.lit("-")) for s in sized]), 256)


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Store ``rows`` with ``place``, their number from 0 in the order of their ``tree``, and
    ``size``, how many the tree has."""
    # The last key lets many equal rows go to different tasks.
    keys = [tree, *order, "_copy"]
    dealt = rows.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(*keys)
    stored = shared_table(
        dealt.sortWithinPartitions(*keys).drop("_copy").withColumn("_row", F.monotonically_increasing_id()),
        "numbered",
    ).withColumn("_task", F.shiftright("_row", 33))
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored.groupBy(tree, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tasks = tasks.select(
        tree,
        "_task",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("size"),
    )
    placed = stored.join(tasks, [tree, "_task"]).withColumn("place", F.col("_row") + F.col("_shift"))
    return placed.drop("_task", "_row", "_shift")


def _linked(level: DataFrame, name: str, height: int, fanout: int) -> DataFrame:
    """Nodes ``tree, place, size, digest, ...`` with their own name and that of their parent,
    which is null for the last node of a tree."""

    def called(at: int, place: Column) -> Column:
        return F.concat_ws(":", F.lit(f"{name}{at}"), place.cast("string"), "tree")

    up = F.floor(F.col("place") / fanout)
    return level.select(
        "*",
        called(height, F.col("place")).alias("node"),
        F.when(F.col("size") > 1, called(height + 1, up)).alias("parent"),
        (F.col("place") % fanout).cast("int").alias("slot"),
    )


def _levels_above(nodes: DataFrame, name: str, height: int, fanout: int) -> list[DataFrame]:
    """The stored levels above ``nodes`` (as :func:`_linked` gives them), until no tree has more
    than one node."""
    levels = []
    while nodes.where("size > 1").limit(1).count():
        height += 1
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / fanout).alias("place"))
        above = runs.agg(
            F.ceil(F.first("size") / fanout).alias("size"),
            F.array_join(F.sort_array(F.collect_list(F.struct("slot", "digest")))["digest"], "").alias("children"),
        )
        nodes = _linked(above.withColumn("digest", F.sha2("children", 256)), name, height, fanout)
        nodes = shared_table(nodes, "nodes")
        levels.append(nodes)
    return levels


def _climbed(spark: SparkSession, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Follow all runs up to the root; the result is stored."""
    # Spark ends recursive queries at a million rows, which guards against endless ones. This one
    # ends at the root, after as many steps as the tree has levels.
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return shared_table(spark.sql(CLIMB_SQL, runs=runs, nodes=nodes), "climbed")
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def _around(children: Column, slot: Column) -> tuple[Column, Column]:
    """The digests before and after the one at ``slot`` in a run of digests."""
    return F.substr(children, F.lit(1), slot * DIGEST), F.substr(children, (slot + 1) * DIGEST + 1)


def _folded_with_own_run(runs: DataFrame) -> DataFrame:
    """Runs of leaves with each leaf's present digest folded with its siblings, ready to climb."""
    children = F.array_join("members.leaf", "")

    def fold(member: Column, at: Column) -> Column:
        before, after = _around(children, at)
        whole = F.sha2(F.concat(before, member["present"], after), 256)
        return F.when(F.col("single"), member["present"]).otherwise(whole)

    return runs.select(
        F.col("node").alias("run"), "parent", "slot", F.transform("members", fold).alias("folded"), "subroot", "digest"
    )


def prove_rows(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_column: str = "doc_id",
    group_column: str = "source",
    altered: dict[str, Column] | None = None,
    fanout: int = 16,
) -> DataFrame:
    """The manifest of a table, with every row's proof and the check of its present values.

    Returns for each row its id, ``leaf`` (the digest of ``columns``), ``subroot`` (the root of
    its group), ``root``, ``proof_sha256`` (digest of all siblings from the leaf up, left to
    right), ``folded_root`` and ``verified``. ``altered`` gives the present values of columns that
    may have changed since; ``folded_root`` is computed from these and the original siblings, and
    ``verified`` tells whether it equals ``root``.

    Rows go by id in their group, those without an id first, and rows with the same id by their
    digest. A null group is one of its own and comes first. A single leaf is its group's root, and
    a single group's root is that of the table. A row that is given twice is two leaves. An empty
    table has no rows.
    """
    now = {**{c: F.col(c) for c in columns}, **(altered or {})}
    leaves = docs.select(
        F.col(id_column).alias("id"),
        # Never null, and in the order of the groups' bytes after the null one.
        F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("")).alias("tree"),
        row_digest([F.col(c) for c in columns]).alias("leaf"),
        row_digest([now[c] for c in columns]).alias("present"),
    )
    leaves = numbered(leaves, "tree", ["id", "leaf"])
    members = F.sort_array(F.collect_list(F.struct("place", "id", "leaf", "present")))
    runs = leaves.groupBy("tree", F.floor(F.col("place") / fanout).alias("run_place")).agg(
        F.first("size").alias("leaves_in_tree"), members.alias("members")
    )
    children = F.array_join("members.leaf", "")
    runs = runs.select(
        "tree",
        F.col("run_place").alias("place"),
        F.ceil(F.col("leaves_in_tree") / fanout).alias("size"),
        F.when(F.col("leaves_in_tree") == 1, children).otherwise(F.sha2(children, 256)).alias("digest"),
        "members",
        (F.col("leaves_in_tree") == 1).alias("single"),
    )
    runs = shared_table(_linked(runs, "group", 1, fanout), "runs")
    inner = _levels_above(runs.drop("members", "single"), "group", 1, fanout)

    # The groups' roots are the lowest nodes of the tree above them.
    every = reduce(DataFrame.unionByName, [n.select("tree", "size", "digest") for n in (runs, *inner)])
    tops = every.where("size = 1").select(F.lit("").alias("all"), F.col("tree").alias("group"), "digest")
    tops = numbered(tops, "all", ["group"]).withColumnRenamed("all", "tree")
    tops = shared_table(_linked(tops, "table", 0, fanout), "group-roots")
    outer = _levels_above(tops, "table", 0, fanout)
    above = tops.select(F.col("group").alias("tree"), F.col("parent").alias("up"), F.col("slot").alias("up_slot"))

    def joined_on(nodes: DataFrame) -> DataFrame:
        """Groups' roots with the parent that they have in the tree above."""
        root = nodes.where("size = 1").join(above, "tree")
        root = root.withColumns({"parent": F.col("up"), "slot": F.col("up_slot"), "subroot": F.col("digest")})
        rest = nodes.where("size > 1").withColumn("subroot", F.lit(None).cast("string"))
        return rest.unionByName(root.drop("up", "up_slot"))

    levels = [*(joined_on(n.drop("place")) for n in inner), *(n.drop("place").withColumn("subroot", F.lit(None).cast("string")) for n in outer)]
    climbing = joined_on(runs.drop("place"))
    if levels:
        nodes = shared_table(reduce(DataFrame.unionByName, levels), "manifest")
        climbed = _climbed(docs.sparkSession, _folded_with_own_run(climbing), broadcast_if_small(nodes, 20_000))
    else:
        climbed = _folded_with_own_run(climbing).withColumn("siblings", F.lit("")).withColumn("root", F.col("digest"))
    proved = runs.select(F.col("node").alias("run"), "members").join(climbed, "run")
    proved = proved.withColumn("own", F.array_join("members.leaf", ""))
    each = proved.select("own", "siblings", "subroot", "root", F.posexplode(F.arrays_zip("members", "folded")).alias("at", "row"))
    siblings = F.concat(*_around(F.col("own"), F.col("at")), "siblings")
    return each.select(
        F.col("row.members.id").alias(id_column),
        F.col("row.members.leaf").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        F.col("row.folded").alias("folded_root"),
        (F.col("row.folded") == F.col("root")).alias("verified"),
    )
