"""A hash tree over a dataset, so that any record can be proved to belong to it.

Records are leaves; within each group, runs of ``FAN_OUT`` consecutive digests are
hashed to their parent, level by level, and the groups' own digests likewise give
one root.  Fixed-offset ``lag`` and ``lead`` columns supply a node's siblings, so
no run is ever gathered.  A record's proof, its siblings up to the root, is enough
to recompute the root from the record alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.ordering import with_row_position
from tabwright.runtime import cut_lineage, release

#: Nodes that share a parent.
FAN_OUT = 16


def record_digest(fields: Sequence[Column]) -> Column:
    """Lowercase hex SHA-256 of a record: each field's UTF-8 length, ``:`` and text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def _hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _ranked_leaves(leaves: DataFrame, group: str, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Leaves with their place in their group, and the written table behind them.

    Rows are range-partitioned, so a huge group spans many tasks.  A task's first row
    of each group and the number of its rows are enough to number them all.  ``tree``
    is the group's number: the place of its first leaf in the whole table.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    row = F.monotonically_increasing_id()
    ranged = cut_lineage(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("task", F.spark_partition_id()).withColumn("at", row.bitwiseAND(F.lit((1 << 33) - 1))))
    parts = ranged.groupBy("task", group).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    tasks = parts.groupBy("task").agg(F.sum("rows").alias("rows")).select(
        "task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    whole = Window.partitionBy(group)
    parts = cut_lineage(
        parts.join(F.broadcast(tasks), "task").withColumn("start", F.col("offset") + F.col("first"))
        .select(F.col("task").alias("p_task"), F.col(group).alias("p_group"), "offset",
                F.min("start").over(whole).alias("tree"), F.sum("rows").over(whole).alias("size")))
    same = (F.col("task") == F.col("p_task")) & F.col(group).eqNullSafe(F.col("p_group"))
    placed = ranged.join(parts, same).withColumn("pos", F.col("offset") + F.col("at") - F.col("tree"))
    return placed.drop("task", "at", "p_task", "p_group", "offset"), ranged


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with the digests before (``left``) and after them (``right``) in their run, concatenated.

    ``nodes`` holds (tree, size, pos, digest, ...): a tree's nodes of one level, numbered
    from 0.  A lag reaches back at most to slot 0 of the run, a lead to its last node.
    """
    slot, run = F.col("pos") % FAN_OUT, F.floor(F.col("pos") / FAN_OUT)
    length = F.least(F.lit(FAN_OUT), F.col("size") - run * FAN_OUT)
    w = Window.partitionBy("tree", "run").orderBy("pos")
    left = [F.when(slot >= k, F.lag("digest", k).over(w)) for k in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(w)) for k in range(1, FAN_OUT)]
    return nodes.withColumn("run", run).withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees, leaves first; a tree ends at the level where one node is left."""
    levels = [leaves]
    while levels[-1].where("size > 1").limit(1).count():
        first = _with_siblings(levels[-1].where("size > 1").select("tree", "size", "pos", "digest")).where(F.col("pos") % FAN_OUT == 0)
        levels.append(cut_lineage(first.select(
            "tree", F.ceil(F.col("size") / FAN_OUT).alias("size"), F.col("run").alias("pos"),
            _hash(F.concat("digest", "right")).alias("digest"))))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, level, digest) of every tree's last node."""
    tops = [level.where("size = 1").select("tree", F.lit(i).alias("level"), "digest") for i, level in enumerate(levels)]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def _proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``proof``: the siblings on the way from each up to the root.

    ``tops`` holds what is above each tree's last node: (tree, level, proof, ...).  It is
    handed down level by level, each node adding its own siblings to its parent's proof.
    """
    carried = [c for c in tops.columns if c not in ("tree", "level", "proof")]
    above = None
    for i in reversed(range(len(levels))):
        ends = tops.where(F.col("level") == i).select("tree", F.lit(0).cast("long").alias("run"), "proof", *carried)
        above = ends if above is None else above.unionByName(ends)
        nodes = _with_siblings(levels[i]).join(above, ["tree", "run"])
        step = F.array(F.struct("left", "right"))
        nodes = nodes.withColumn("proof", F.when(F.col("size") > 1, F.concat(step, "proof")).otherwise(F.col("proof")))
        if i:
            above = cut_lineage(nodes.select("tree", F.col("pos").alias("run"), "proof", *carried))
    return nodes.drop("run", "left", "right", "pos", "size")


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, step: _hash(F.concat(step["left"], node, step["right"])))


def manifest(records: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group_col: str = "source",
             received: Mapping[str, str] | None = None) -> DataFrame:
    """The place of every record in the dataset's hash tree.

    A leaf is the digest of ``fields``.  Leaves are in the order of ``id_col`` within each
    group, groups in the order of their names' bytes, null first.  ``received`` names,
    for some fields, the columns that hold what another copy of the dataset has there.

    Returns one row per record: (id, group, leaf, subroot, root, proof, received_leaf).
    ``subroot`` is the group's digest, ``root`` that of all.  ``proof`` is an array of (left,
    right), the sibling digests on each level from the leaf up, each concatenated; see
    :func:`fold`.  ``received_leaf`` is the digest of the other copy's record.

    Null fields, ids and groups are values of their own.  Repeated ids are ordered by
    their digests, and every repeated row is a leaf.  A dataset of one record has that
    leaf as its root and an empty proof.  An empty table gives an empty result.
    """
    received = received or {}
    seen = record_digest([F.col(received.get(f, f)) for f in fields])
    digest = record_digest([F.col(f) for f in fields])
    digests = cut_lineage(
        records.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"), digest.alias("digest"),
                       *([seen.alias("seen")] if received else []), F.monotonically_increasing_id().alias("row"))
        # As bytes, and the second digest only where it differs: half the size on disk.
        .withColumn("seen", F.unhex(F.when(F.col("seen") != F.col("digest"), F.col("seen"))) if received else F.lit(None).cast("binary"))
        .withColumn("digest", F.unhex("digest")))
    placed, ranged = _ranked_leaves(digests, "grp", ["id", "digest", "row"])
    release(digests)
    leaves = placed.withColumn("digest", F.lower(F.hex("digest")))
    levels = _levels(leaves)
    groups = _tops(levels)
    order = with_row_position(groups, ["tree"], "pos")
    count = order.count()
    top_levels = _levels(cut_lineage(order.select(
        F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), "pos", "digest",
        F.col("tree").alias("below"), "level")))
    root = _tops(top_levels).select("tree", "level", F.col("digest").alias("root"),
                                    F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    subroots = cut_lineage(_proofs(top_levels, root).select(
        F.col("below").alias("tree"), F.col("level"), F.col("digest").alias("subroot"), "root", "proof"))
    return _proofs(levels, subroots).select(
        F.col("id").alias(id_col), F.col("grp").alias(group_col), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        F.coalesce(F.lower(F.hex("seen")), F.col("digest")).alias("received_leaf"))


def manifest_digest(proved: DataFrame, id_col: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """Each record's part of the manifest in fixed size, and whether the received copy matches it.

    ``proof_sha256`` is the hash of the proof's digests, each level's from left to right.
    ``folded_root`` follows from the received record and the proof; ``verified`` says that
    it is the root.  Columns of ``keep`` follow.
    """
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return (proved.withColumn("proof_sha256", _hash(siblings)).withColumn("folded_root", fold(F.col("received_leaf"), F.col("proof")))
            .select(id_col, "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified"), *keep))
