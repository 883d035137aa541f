"""Order documents so that every stretch of the corpus holds its sources in target proportions.

Each source's documents go out in blocks.  Block j of a source with weight w is
released at slot (j - 1) / w and due at slot j / w (proportionate fairness,
Baruah et al., 1996), and the earliest deadline goes first.  Weights are whole
numbers of slots in a cycle, after which every source has had exactly its share,
so one cycle's schedule, worked out once, gives every block of any corpus its
place without a pass over the blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.io import read_table

#: Parts that each source is numbered in, so that no task numbers a whole source.
PARTS = 1024


def apportion(weights: Mapping, cycle: int) -> dict:
    """Whole slots of a cycle for every source, one at least (largest remainders).

    The cycle grows with the number of sources where it is too short for them.
    """
    shares = {s: max(float(w or 0), 0.0) for s, w in weights.items()}
    total = sum(shares.values()) or 1.0
    cycle = max(cycle, 4 * len(shares))
    slots = {s: max(1, int(cycle * w / total)) for s, w in shares.items()}
    by_rest = sorted(shares, key=lambda s: (slots[s] - cycle * shares[s] / total, str(s)))
    for s in by_rest[:max(0, cycle - sum(slots.values()))]:
        slots[s] += 1
    return slots


def cycle_schedule(slots: Mapping) -> list[tuple]:
    """(source, block in the cycle, release, deadline, slot), the earliest deadline first.

    ``slots`` holds each source's number of blocks in a cycle of their sum.  At
    every slot each source has had less than one block more or less than its share.
    """
    cycle = sum(slots.values())
    names = sorted(slots, key=str)

    def window(name, block: int) -> tuple[int, int]:
        return block * cycle // slots[name], -(-(block + 1) * cycle // slots[name])

    waiting = [(0, i, 0) for i in range(len(names))]  # (release, source, block)
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []  # (deadline, source, block)
    out = []
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            release, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (window(names[i], block)[1], i, block))
        deadline, i, block = heapq.heappop(ready)
        out.append((names[i], block, window(names[i], block)[0], deadline, slot))
        if block + 1 < slots[names[i]]:
            heapq.heappush(waiting, (window(names[i], block + 1)[0], i, block + 1))
    return out


def mixing_order(documents: DataFrame, weights: Mapping | None = None, smoothing: float = 0.7,
                 block_rows: int = 16, cycle: int = 10_000, id_col: str = "doc_id",
                 source_col: str = "source") -> DataFrame:
    """The place of every document in the mix, beside the document's own columns.

    ``weights`` gives each source's target share; a source without a positive
    weight gets one slot a cycle.  Without weights, a source of n documents
    weighs n ** ``smoothing``, so small sources come more often than their size
    says.  No document is dropped or repeated: a source that runs out leaves its
    slots empty, and the others keep their proportions.

    Adds _block, _release, _deadline, _slot and _place.  Blocks count from 0
    within the source, slots over the whole mix; _place orders the documents and
    is unique.  Within a source, documents come in the order of a hash of their
    id.  A null source is a source of its own; an empty table stays empty.
    """
    source = F.col(source_col)
    rows = documents.withColumn("_h", F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")))).withColumn(
        "_part", F.pmod("_h", F.lit(PARTS)).cast("int"))
    # Numbering and the join below share this key, so that whole rows are sent around once for both.
    # Inside a struct, null equals null.
    rows = rows.withColumn("_group", F.struct(source.alias("s"), F.col("_part").alias("p")))
    counts = rows.groupBy(source.alias("_s"), F.col("_part").alias("_p")).agg(F.count("*").alias("_n"))
    sizes = {r["_s"]: r["n"] for r in counts.groupBy("_s").agg(F.sum("_n").alias("n")).collect()}
    slots = apportion({s: n ** smoothing if weights is None else weights.get(s) for s, n in sizes.items()}, cycle)
    length = sum(slots.values())

    spark, kind = documents.sparkSession, documents.schema[source_col].dataType.simpleString()
    shares = spark.createDataFrame(list(slots.items()), f"_s0 {kind}, _share long")
    earlier = Window.partitionBy("_s").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    parts = (counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
             .join(shares, F.expr("_s <=> _s0"))
             .select(F.struct(F.col("_s").alias("s"), F.col("_p").alias("p")).alias("_group"), "_earlier", "_share"))
    # A cycle has a fixed number of slots, so its schedule is small however large the corpus is.
    schedule = spark.createDataFrame(
        cycle_schedule(slots), f"_s1 {kind}, _turn long, _release0 long, _deadline0 long, _slot0 long")

    within = F.row_number().over(Window.partitionBy("_group").orderBy("_h", id_col))
    whole_cycles = F.floor(F.col("_block") / F.col("_share")) * length
    return (rows.withColumn("_within", within).join(parts, "_group")
            .withColumn("_number", F.col("_earlier") - 1 + F.col("_within"))
            .withColumn("_block", F.floor(F.col("_number") / block_rows))
            .join(F.broadcast(schedule), F.expr("_group.s <=> _s1 and _block % _share = _turn"))
            .withColumn("_release", whole_cycles + F.col("_release0"))
            .withColumn("_deadline", whole_cycles + F.col("_deadline0"))
            .withColumn("_slot", whole_cycles + F.col("_slot0"))
            .withColumn("_place", F.col("_slot") * block_rows + F.col("_number") % block_rows)
            .select(*documents.columns, "_block", "_release", "_deadline", "_slot", "_place"))


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The documents in mixed order, columns as they are.

    Rows are range-partitioned and sorted by their place, so written files hold
    consecutive stretches of the mix.  Options are those of :func:`mixing_order`.
    """
    return (mixing_order(documents, **options).repartitionByRange("_place").sortWithinPartitions("_place")
            .select(*documents.columns))


def source_mix_query(spark: SparkSession, root: str) -> DataFrame:
    """Mixed order of all documents, with each block's release time and deadline."""
    placed = mixing_order(read_table(spark, root, "documents").select("doc_id", "source"))
    return placed.select("doc_id", "source", *(F.col(f"_{c}").alias(c) for c in (
        "block", "release", "deadline", "slot", "place")))
