"""Near-duplicate documents: a Jaccard join on word n-grams with prefix filtering.

Two texts that share most of their n-grams must share one among the first few
of each, in any common order of the n-grams.  Ordered from rare to frequent,
those first few (the prefix) hardly ever meet by chance, so only they are
joined; length, positional and suffix filters drop most of what meets, small
sketches of whole sets nearly all the rest that met by chance, and each
surviving pair is verified once on whole sets.

Exact copies are one set, so they are joined as one.  A large group of near
copies shares its prefix n-grams and would meet in all pairs; its members are
first compared with a few of their own only.  Pairs are needed between sets
whose connection is still open, and those all follow at the end, so no link
that matters for the groups is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright._shipping import ship_by_value
from tabwright.io import read_table
from tabwright.operators.graph import connected_components
from tabwright.runtime import cut_lineage, release

#: Document frequencies are counted in this many cells, whatever the corpus: n-grams that share
#: a cell share a count.  The order that follows affects speed only, never the result.
CELL_BITS = 22
SLICES = 64
#: Bytes of a text hashed at a time.
CHUNK = 1 << 20
#: So many chosen documents' ids (some 50 MB) are sent to the text; more are joined by shuffle.
BROADCAST_IDS = 1_000_000


class Shingler:
    """Distinct hashed n-grams of a text; built once in each task."""

    def __init__(self, length: int) -> None:
        self.length = length
        random = np.random.default_rng(1)
        odd = random.integers(1, 1 << 63, 257, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.byte = odd[:256].copy()
        self.byte[65:91] = self.byte[97:123]  # A-Z count as a-z
        self.space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
        self.factor = random.integers(1, 1 << 63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.base, self.size = int(odd[256]), 0
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        """Powers of the base, and of its inverse, for texts of up to ``size`` bytes."""
        powers = [np.full(size, b, dtype=np.uint64) for b in (self.base, pow(self.base, -1, 1 << 64))]
        for p in powers:
            p[0] = 1
        self.power, self.inverse = (np.cumprod(p) for p in powers)
        self.size = size

    def _words(self, data: bytes) -> np.ndarray:
        """A hash of each word: a polynomial over its bytes, whatever its place in the text."""
        a = np.frombuffer(data, dtype=np.uint8)
        if len(a) > self.size:
            self._grow(1 << (len(a) - 1).bit_length())
        gap = np.ones(len(a) + 2, dtype=bool)
        gap[1:-1] = self.space[a]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        start, end = edges[::2], edges[1::2]
        total = np.zeros(len(a) + 1, dtype=np.uint64)
        np.cumsum(self.byte[a] * self.power[:len(a)], out=total[1:])
        return _mix((total[end] - total[start]) * self.inverse[np.minimum(start, self.size - 1)])

    def __call__(self, text: str | None) -> np.ndarray:
        data = (text or "").encode("utf-8", "surrogatepass")
        parts, at = [], 0
        while at < len(data):
            end = at + CHUNK
            while end < len(data) and not self.space[data[end]]:
                end += 1
            parts.append(self._words(data[at:end]))
            at = end
        words = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
        n = min(len(words), self.length)
        if not n:
            return words
        h = np.full(len(words) - n + 1, n, dtype=np.uint64)
        for i in range(n):
            h += words[i:len(words) - n + 1 + i] * self.factor[i]
        return np.unique(_mix(h))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _set_key(grams: np.ndarray) -> int:
    """A fingerprint of a whole set."""
    return int(_mix(np.array([_mix(grams + np.uint64(len(grams))).sum()], dtype=np.uint64)).view(np.int64)[0])


def _sketch(grams: np.ndarray) -> np.ndarray:
    """For every cell of a small table, one bit: whether an odd number of the n-grams falls into it.

    The table has a bit for each n-gram at least.  Half of it laid over the other
    half is the table of half the size.
    """
    cells = 1 << max(6, (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 5, percent: int = 75) -> DataFrame:
    """The group of every document under "shares at least ``percent`` % of its n-grams".

    A document's set holds its distinct n-grams of ``length`` white-space
    separated words with A-Z lower-cased; a shorter text is one n-gram.  Two
    documents are linked when 100 times the size of the sets' intersection is
    at least ``percent`` times that of their union; groups follow the links
    transitively.

    Returns (id, n_shingles, component_id), one row per input row, with
    component_id the smallest id of the group.  Null, empty and blank texts have
    no n-grams and are alone.
    """
    placed = _placed(documents, id_col, text_col, length, percent)
    first = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("first"))
    return (placed.join(first, "component", "left")
            .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("first", "id").alias("component_id")))


def _placed(documents: DataFrame, id_col: str, text_col: str, length: int = 5, percent: int = 75) -> DataFrame:
    """(id, print, n, component) of every row: its text's hash, its set's size and its group, null without words."""
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = cut_lineage(_read_sets(docs, length))
    sets = read.where("slice is null").select("id", "print", "n", "key")
    sketches = read.where("slice is null").select("key", "n", "sketch")
    postings = cut_lineage(_shared_prefixes(docs, _frequency_classes(read), length, percent))

    def verify(pairs: DataFrame) -> DataFrame:
        likely = cut_lineage(_likely_pairs(sketches, pairs, percent))
        return _verify(docs, sets, likely, length, percent)

    groups = _groups_of_sets(postings, verify, percent)
    return (sets.join(groups, sets["key"] == groups["node"], "left")
            .select("id", "print", "n", F.coalesce("component", "key").alias("component")))


def _read_sets(docs: DataFrame, length: int) -> DataFrame:
    """Each document's set size, fingerprint and sketch, and each task's document frequencies.

    Frequencies come as compressed slices of the cell table in rows of their own.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle, counts = Shingler(length), np.zeros(1 << CELL_BITS, dtype=np.uint32)
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for text in batch["text"]:
                grams = shingle(text)
                counts[grams >> np.uint64(64 - CELL_BITS)] += 1
                sizes.append(len(grams))
                keys.append(_set_key(grams) if len(grams) else None)
                sketches.append(_sketch(grams) if len(grams) else None)
            yield pd.DataFrame({"id": batch["id"], "print": batch["print"], "n": sizes, "key": pd.array(keys, dtype="Int64"),
                                "sketch": sketches, "slice": None, "counts": None})
        if counts.any():
            yield pd.DataFrame({"id": None, "print": None, "n": None, "key": None, "sketch": None, "slice": range(SLICES),
                                "counts": [zlib.compress(part.tobytes(), 1) for part in np.split(counts, SLICES)]})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.withColumn("print", F.xxhash64("text")).mapInPandas(read, f"id {kind}, print long, n int, key long, sketch array<long>, slice int, counts binary")


def _frequency_classes(read: DataFrame) -> np.ndarray:
    """For every cell, four times the binary logarithm of its document frequency (4 MB in all)."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["slice"], batch["counts"]):
                part = np.frombuffer(zlib.decompress(counts), dtype=np.uint32).astype(np.uint64)
                total[i] = total[i] + part if i in total else part
        for i, part in total.items():
            yield pd.DataFrame({"slice": [i], "classes": [
                np.round(4 * np.log2(np.maximum(part, 1))).astype(np.uint8).tobytes()]})

    rows = (read.where("slice is not null").select("slice", "counts").repartition(SLICES, "slice")
            .mapInPandas(add, "slice int, classes binary").collect())
    classes = np.zeros((SLICES, (1 << CELL_BITS) // SLICES), dtype=np.uint8)
    for r in rows:
        classes[r["slice"]] = np.frombuffer(r["classes"], dtype=np.uint8)
    return classes.reshape(-1)


def _shared_prefixes(docs: DataFrame, classes: np.ndarray, length: int, percent: int) -> DataFrame:
    """Prefix n-grams that stand in the prefixes of several sets.

    (token, key, n, at, tail, frequent): the n-gram, the set, its size, the
    n-gram's place in it, and a profile of what follows for the suffix filter.
    """
    # An n-gram's document frequency is at most its cell's.  Frequent cells are shared by all means;
    # the others are few enough to be looked at together.
    frequent = int(max(40, np.median(classes) + 16))
    table = docs.sparkSession.sparkContext.broadcast(classes)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle, seen = Shingler(length), set()
        for batch in batches:
            rows, held = [], 0
            for text in batch["text"]:
                grams = shingle(text)
                n = len(grams)
                if not n or (key := _set_key(grams)) in seen:
                    continue  # copies within a task are one set
                seen.add(key)
                rank = table.value[grams >> np.uint64(64 - CELL_BITS)]
                order = np.argsort(rank, kind="stable")  # grams are sorted already: ties go by hash
                prefix = n - -(-percent * n // 100) + 1
                grams, rank = grams[order], rank[order[:prefix]]
                quarter = (grams & np.uint64(3)).astype(np.int64)
                tail = np.zeros(prefix, dtype=np.int64)
                for q in range(4):
                    part = quarter == q
                    tail |= np.minimum(part.sum() - np.cumsum(part[:prefix]), 32767) << (15 * q)
                rows.append((grams[:prefix].view(np.int64), np.full(prefix, key), np.full(prefix, n, dtype=np.int32),
                             np.arange(prefix, dtype=np.int32), tail, rank > frequent))
                held += prefix
                if held > 100_000:
                    yield table_of(rows)
                    rows, held = [], 0
            if rows:
                yield table_of(rows)

    def table_of(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("token", "key", "n", "at", "tail", "frequent"), map(np.concatenate, zip(*rows)))))

    rows = docs.select("text").mapInPandas(
        cut, "token long, key long, n int, at int, tail long, frequent boolean")
    part = Window.partitionBy("token", F.when(F.col("frequent"), F.pmod("key", F.lit(64))))
    # The smaller set of a similar pair has their first common n-gram in an even shorter prefix.
    early = F.expr(f"at <= n - ceil({2 * percent} * n / {100 + percent})")
    shared = F.col("frequent") | (F.min("key").over(part) != F.max("key").over(part)) & F.max(early).over(part)
    again = F.coalesce(F.lag("key").over(part.orderBy("key")) == F.col("key"), F.lit(False))
    return rows.withColumns({"shared": shared, "again": again}).where("shared and not again").drop("shared", "again", "frequent")


def _groups_of_sets(postings: DataFrame, verify: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(node, component) of every set that has a link."""
    links = groups = None
    open_before = None
    while True:
        labelled = postings if groups is None else (
            postings.join(groups, postings["key"] == groups["node"], "left"))
        label = F.col("key") if groups is None else F.coalesce("component", "key")
        labelled = cut_lineage(labelled.select("token", "key", "n", "at", "tail", label.alias("label")))
        # At first every set is a group of its own, so there is nothing to add up.
        members = (labelled.select("token", "label", F.lit(1).cast("long").alias("m")) if groups is None else
                   labelled.groupBy("token", "label").agg(F.count("*").alias("m")))
        # N-grams whose sets are all connected need no more pairs.
        tokens = cut_lineage(members.groupBy("token").agg(F.sum("m").alias("m"), F.max(F.struct("m", "label")).alias("most"))
                             .where("m > most.m").select("token", "m", F.col("most.m").alias("inside"), F.col("most.label").alias("main")))
        still_open = tokens.agg(F.coalesce(F.sum(F.expr("m * (m - inside)")), F.lit(0))).first()[0]
        last = still_open <= 4 * labelled.count() or (open_before is not None and still_open > 0.8 * open_before)
        open_before = still_open
        if last:  # everything that is still open, however much it is
            sides = labelled.join(tokens.select("token", "main"), "token").withColumn("outside", F.col("label") != F.col("main"))
            pairs = _meet(sides.where("outside"), sides, percent, "not y.outside or x.key < y.key")
        else:
            pairs = _meet(_delegates(labelled), labelled, percent)
        pairs = cut_lineage(pairs)
        release(labelled)
        release(tokens)
        found = verify(pairs)
        links = cut_lineage(found if links is None else links.union(found))
        groups = cut_lineage(connected_components(links, "a", "b"))
        release(pairs)
        if last:
            return groups


def _delegates(labelled: DataFrame) -> DataFrame:
    """A few sets of each n-gram: mostly the same ones for all n-grams of a group.

    Edits leave rare n-grams, which stand first.  So where a group's common n-gram
    stands earliest, the set has the fewest edits and is the likeliest to be
    similar to the others.  One more is chosen by its key, a hash.
    """
    split = labelled.groupBy("token").agg(
        F.min("label").alias("low"), F.max("label").alias("high"),
        F.min(F.struct("at", "key", "n", "tail", "label")).alias("central"),
        F.min(F.struct("key", "at", "n", "tail", "label")).alias("any"))
    any_row = F.expr("named_struct('at', any.at, 'key', any.key, 'n', any.n, 'tail', any.tail, 'label', any.label)")
    return (split.where("low <> high")
            .select("token", F.explode(F.array_distinct(F.array("central", any_row))).alias("d")).select("token", "d.*"))


def _meet(few: DataFrame, all_rows: DataFrame, percent: int, once: str = "true") -> DataFrame:
    """Pairs of sets from both tables, not yet connected, that may still be similar enough.

    Sets of n and m n-grams must overlap in ``need`` of them, so their first common
    one stands at place n - need or before in one set and m - need or before in the
    other (positional filter), and what follows it must still hold need - 1 common ones
    (suffix filter: n-grams are counted by the last bits of their hash, and each
    difference of these counts is one that is not common).  Later common n-grams may fail
    both, so every row is held against them before it leaves the join.
    """
    x, y = few.alias("x"), all_rows.alias("y")
    need = f"ceil({percent} * (x.n + y.n) / {100 + percent})"
    apart = " + ".join(f"abs((shiftright(x.tail, {15 * q}) & 32767) - (shiftright(y.tail, {15 * q}) & 32767))"
                       for q in range(4))
    similar = (f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) and x.at <= x.n - {need} and y.at <= y.n - {need}"
               f" and {apart} <= x.n - x.at + y.n - y.at - 2 * {need}")
    return (x.join(y, F.expr(f"x.token = y.token and x.label <> y.label and ({once}) and {similar}"))
            .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct())


def _likely_pairs(sketches: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs without those whose sketches already show too many n-grams that are not common.

    A bit that differs takes at least one n-gram that only one of the sets holds.  So no similar
    pair is dropped, and hardly any pair that met by chance has its whole sets sent around.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    one = cut_lineage(sketches.join(ends, "key", "left_semi").groupBy("key")
                      .agg(F.first("n").alias("n"), F.first("sketch").alias("sketch")))
    x, y = (one.select(F.col("key").alias(end), F.struct("n", "sketch").alias(name)) for end, name in (("a", "x"), ("b", "y")))
    # Similar sets have tables of one size, or one is twice as long and its second half is laid over the first.
    differing = ("aggregate(sequence(0, least(size(x.sketch), size(y.sketch)) - 1), 0, (n, i) -> n + bit_count(x.sketch[i] ^ y.sketch[i]"
                 " ^ coalesce(get(x.sketch, i + size(y.sketch)), 0) ^ coalesce(get(y.sketch, i + size(x.sketch)), 0)))")
    return (pairs.join(x, "a").join(y, "b")
            .where(f"{differing} <= x.n + y.n - 2 * ceil({percent} * (x.n + y.n) / {100 + percent})").select("a", "b"))


def _verify(docs: DataFrame, sets: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough.

    The set that stands in more pairs stays where it is hashed to; the other one is
    sent there, once for each of its pairs.  Sets are read again from one document each.
    """
    degree = pairs.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").count()
    one = cut_lineage(sets.join(degree, "key").groupBy("key", "count").agg(F.min(F.struct("id", "print")).alias("d"))
                      .select("key", "count", "d.id", "d.print"))
    ends = [one.select(F.col("key").alias(end), F.struct("count", "key").alias(f"of_{end}")) for end in "ab"]
    directed = cut_lineage(pairs.join(ends[0], "a").join(ends[1], "b").select(
        F.greatest("of_a", "of_b")["key"].alias("hub"), F.least("of_a", "of_b")["key"].alias("key")))
    hubs = _gram_sets(docs, one.join(directed.select(F.col("hub").alias("key")).distinct(), "key", "left_semi"), length)
    sent = _gram_sets(docs, one.join(directed.select("key").distinct(), "key", "left_semi"), length)
    pair = (directed.join(sent, "key")
            .join(hubs.select(F.col("key").alias("hub"), F.col("grams").alias("hub_grams")), "hub"))
    both = F.size(F.array_intersect("grams", "hub_grams"))
    return (pair.where(100 * both >= percent * (F.size("grams") + F.size("hub_grams") - both))
            .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")))


def _gram_sets(docs: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """(key, grams) of the chosen sets, given as (key, id, print) of one document each."""
    def gram_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler(length)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at:at + 500]
                yield pd.DataFrame({"key": part["key"].array, "grams": [shingle(t).view(np.int64) for t in part["text"]]})

    found = docs.alias("t").join(_sent_to_texts(cut_lineage(chosen)).alias("o"), F.expr("t.id <=> o.id and xxhash64(t.text) = o.print"))
    return found.select("key", "text").mapInPandas(gram_sets, "key long, grams array<long>")


def _sent_to_texts(chosen: DataFrame) -> DataFrame:
    """The ids of chosen documents, marked to be sent to the texts in a join where they are few enough."""
    return F.broadcast(chosen) if chosen.count() <= BROADCAST_IDS else chosen


def keep_one_per_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of each near-duplicate group, with the group's smallest id, columns as they are.

    Rows that repeat an id are judged by their own text.  Documents without words
    are no duplicates and all stay.
    """
    # Rows that repeat an id have texts of their own, so the text's hash is part of the key.
    texts = cut_lineage(_placed(documents, id_col, text_col, **options).where("component is not null")
                        .groupBy("component", F.col("id").alias("_id"), F.col("print").alias("_print"))
                        .agg(F.count("*").alias("copies")))
    first = texts.groupBy("component").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_print")).alias("first"))
    kept = F.expr("_id <=> first._id and _print = first._print")
    crowded = cut_lineage(texts.join(first, "component").withColumn("kept", kept).where("not kept or copies > 1")
                          .select("_id", "_print", "kept"))
    same = documents[id_col].eqNullSafe(crowded["_id"]) & (F.xxhash64(documents[text_col]) == crowded["_print"])
    alone = documents.join(_sent_to_texts(crowded), same, "left_anti")
    repeated = crowded.where("kept")
    if repeated.isEmpty():
        return alone
    one_each = (documents.join(repeated, same, "left_semi").withColumn("_print", F.xxhash64(text_col))
                .dropDuplicates([id_col, "_print"]).drop("_print"))
    return alone.union(one_each)


def document_groups_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


ship_by_value(__name__)
