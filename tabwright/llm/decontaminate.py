"""Find and remove benchmark passages in training documents.

The benchmark's word windows form a hash table that every task holds; each
document's windows are looked up in it while the text is scanned, so documents
are never shuffled.  Only looked-up windows whose words really agree count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.io import read_table
from tabwright.llm.words import NOT_WORD, word_array

#: A table of this many windows takes about 100 MB in a task; a larger one is joined by shuffle.
BROADCAST_WINDOWS = 400_000


def benchmark_windows(benchmark: DataFrame, length: int = 13, id_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """Distinct windows of ``length`` words with the items that hold them.

    An item of fewer words is one window; an item without words has none.
    Returns (size, key, window, items): the number of words, their hash, the
    words joined by a space, and the item ids as strings.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), word_array(F.col(text_col)).alias("w"))
    size = F.least(F.size("w"), F.lit(length))
    starts = F.sequence(F.lit(1), F.size("w") - size + 1)
    windows = (items.where(F.size("w") > 0).withColumn("size", size)
               .select("item", "size", "w", F.explode(starts).alias("at"))
               .select("item", "size", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("window"),
                       F.xxhash64(*(F.when(i < F.col("size"), F.get("w", F.col("at") - 1 + i)) for i in range(length)))
                       .alias("key")))
    return windows.groupBy("size", "key", "window").agg(F.collect_set("item").alias("items"))


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", **options) -> DataFrame:
    """How much of each document stands in benchmark windows.

    A document word is hit when it lies in any occurrence of a window; a
    document is contaminated when at least one word in ``one_in`` is hit.
    Returns one row per document row: (id, n_words, n_hit, n_items,
    items_sha256, contaminated, spans), with spans the hit word ranges as
    (first, last), words counted from 0, or null where there are none.

    Null and empty texts have no words and are clean.  Rows that repeat an id
    are judged by their own text.  An empty benchmark leaves all clean.

    Options: ``length`` (13) words a window, ``one_in`` (20), ``item_col``,
    ``item_text_col``, ``broadcast_windows``.
    """
    return _judge(documents, benchmark, id_col, text_col, **options).drop("print")


def _judge(documents: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, length: int = 13,
           one_in: int = 20, item_col: str = "item_id", item_text_col: str = "text",
           broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    windows = benchmark_windows(benchmark, length, item_col, item_text_col)
    docs = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"),
                            word_array(F.col(text_col)).alias("w"))
    scanned = _scan(docs, windows, length, broadcast_windows)
    so_far = Window.partitionBy("id", "print").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = scanned.withColumn("from", F.greatest("first", F.coalesce(F.max("last").over(so_far) + 1, F.lit(0))))
    new = F.greatest(F.col("last") - F.col("from") + 1, F.lit(0)).cast("long")
    judged = fresh.groupBy("id", "print").agg(
        F.sum(F.col("start").cast("int")).alias("copies"), F.max("n_words").alias("n_words"),
        F.coalesce(F.sum(new), F.lit(0)).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.array_sort(F.collect_list(F.when(new > 0, F.struct(F.col("from").alias("first"), "last")))).alias("spans"))
    return (judged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(F.col("id").alias(id_col), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
                    "spans", "print"))


def _scan(docs: DataFrame, windows: DataFrame, length: int, most: int) -> DataFrame:
    """One row for the start of each document and one for every window that occurs in it.

    (id, print, start, n_words, first, last, items); first to items are null
    where no window occurs.
    """
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most ``length`` of them
    small = windows.limit(most + 1).count() <= most
    # The outer form keeps documents without words, and Spark from cutting words once more for a filter.
    placed = docs.select("id", "print", "w", F.posexplode_outer("w").alias("at", "word"))
    next_words = [F.col("word"), *(F.get("w", F.col("at") + i) for i in range(1, length))]
    keyed = F.array(*(F.struct(F.lit(n).alias("size"), F.xxhash64(*next_words[:n]).alias("key")) for n in sizes or [1]))
    one = F.get(keyed, F.lit(0)) if len(sizes) < 2 else F.explode(keyed)
    here = F.concat(F.array_join(F.slice("w", F.col("at") + 1, F.col("size")), " "), F.lit(" "))
    scanned = (placed.select("id", "print", "w", "at", one.alias("k"))
               .select("id", "print", "w", "at", F.size("w").cast("long").alias("n_words"), "k.size", "k.key")
               .withColumn("start", F.coalesce(F.col("at") == 0, F.lit(True)) & (F.col("size") == (sizes or [1])[0])))
    table = windows.select(F.col("size").alias("w_size"), F.col("key").alias("w_key"), "window", "items")
    if small:
        table = F.broadcast(table)
    else:  # a shuffled row carries its window's words, not its document's
        scanned, here = scanned.withColumn("here", here).drop("w"), F.col("here")
    # As many words on both sides: a common beginning means equal windows.  It is tried after the keys agree.
    equal = (F.col("size") == F.col("w_size")) & (F.col("key") == F.col("w_key")) & here.startswith(
        F.concat("window", F.lit(" ")))
    found = scanned.join(table, equal, "left").where("start or window is not null")
    hit = F.col("window").isNotNull()
    return found.select("id", "print", "start", "n_words", F.when(hit, F.col("at")).alias("first"),
                        F.when(hit, F.col("at") + F.col("size") - 1).alias("last"), "items")


def remove_contamination(documents: DataFrame, benchmark: DataFrame, what: str = "documents",
                         id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Documents without what the benchmark contaminates.

    ``what`` is "documents" (contaminated documents go) or "spans" (they stay,
    without the words of the hit spans and the separators after them).  Columns
    stay as they are, and so do all clean documents.
    """
    if what not in ("documents", "spans"):
        raise ValueError(f"what must be 'documents' or 'spans', not {what!r}")
    # Rows that repeat an id have texts of their own, so the text's hash is part of the key.
    judged = (_judge(documents, benchmark, id_col, text_col, **options).where("contaminated")
              .select(F.col(id_col).alias("_id"), F.col("print").alias("_print"), F.col("spans").alias("_spans"))
              .dropDuplicates(["_id", "_print"]))
    same = documents[id_col].eqNullSafe(judged["_id"]) & (F.xxhash64(documents[text_col]) == judged["_print"])
    if what == "documents":
        return documents.join(judged, same, "left_anti")
    separators = NOT_WORD[:-1]
    words = F.regexp_extract_all(text_col, F.lit(f"[^{separators[1:]}+{separators}*"), F.lit(0))
    kept = F.filter(words, lambda w, i: ~F.exists("_spans", lambda s: i.between(s["first"], s["last"])))
    cut = F.concat(F.regexp_extract(text_col, f"^{separators}*", 0), F.array_join(kept, ""))
    return (documents.join(judged, same, "left")
            .withColumn(text_col, F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(cut))
            .select(*documents.columns))


def document_contamination_query(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("spans")
