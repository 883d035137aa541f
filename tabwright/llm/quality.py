"""Rules for the quality of texts, judged together with the host that they come from.

Some rules hold everywhere.  Others also hit good texts now and then, so they
only count on hosts where failures are frequent.  A host's failure rate is drawn
towards the rate of all hosts by a beta prior fitted to them, so a host with few
documents is not condemned by one or two of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.io import read_table
from tabwright.runtime import cut_lineage

NOT_SPACE = "[^ \\t-\\r]"
SYMBOLS = "[#*$%&|<>]"

#: Rules that every text must keep, as conditions on its counts that say when it fails.
STRICT_RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
#: Rules that only count on hosts with many failures.
HOST_RULES = {
    "some_repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_words": "word_chars < 3 * n_words or word_chars > 12 * n_words",
}
#: The prior weighs as much as this many documents of a host, at least and at most.
LEAST_PRIOR, MOST_PRIOR = 10, 1000
#: Each host's verdict is held this many times, so that a huge host's documents meet it in as many tasks.
SPREAD = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a window of words which the text holds twice or more.

    Windows are compared by 64-bit hashes.  Most texts repeat none and are done once
    that is known.  For the others, a sort of hashes with their places in the low bits
    finds the few windows that may be repeated, and only these are compared in full.
    """
    size = F.size(words)
    starts = F.slice(words, 1, F.greatest(size - (window - 1), F.lit(0)))
    keys = F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(words, i + F.lit(k)) for k in range(1, window))))
    place_bits = F.length(F.bin(size))

    def alike(rows: Column, key: Callable[[Column], Column]) -> Column:
        return F.filter(rows, lambda x, i: (key(x) == key(F.get(rows, i - F.lit(1)))) | (key(x) == key(F.get(rows, i + F.lit(1)))))

    def covered(hashes: Column) -> Column:
        high = F.call_function("shiftleft", F.lit(-1).cast("long"), place_bits)
        packed = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(high).bitwiseOR(i.cast("long"))))
        maybe = _let(packed, lambda p: alike(p, lambda x: x.bitwiseAND(high)))
        placed = F.transform(maybe, lambda x: x.bitwiseAND(F.bitwise_not(high)).cast("int"))
        full = F.sort_array(F.transform(placed, lambda at: F.struct(F.get(hashes, at).alias("key"), at.alias("at"))))
        twice = _let(full, lambda f: alike(f, lambda x: x["key"]))
        return _let(F.sort_array(F.transform(twice, lambda x: x["at"])), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + F.lit(1)) - x, F.lit(window)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return _let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0).cast("long")).otherwise(covered(k)))


def text_counts(text: Column) -> list[Column]:
    """What the rules look at: two structs, ``words`` and ``lines``, and a number, all of them longs.

    words.n_words (cut at ASCII white space), words.n_repeat_words (words in three-word
    windows that occur twice or more), words.spaces (white-space characters),
    lines.n_lines (lines with a word), lines.n_dup_lines (those equal to an earlier line)
    and n_symbols.  A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    spaced = text
    for space in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(NOT_SPACE))
    return [
        _let(F.split(spaced, " ", -1), lambda pieces: _let(F.array_remove(pieces, ""), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
            (F.size(pieces) - 1).cast("long").alias("spaces")))).alias("words"),
        _let(lines, lambda at: F.struct(F.size(at).cast("long").alias("n_lines"), (
            F.size(at) - F.size(F.array_distinct(at))).cast("long").alias("n_dup_lines"))).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols")]


def failure_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution (a, b) that hosts' failure rates follow, from ``n`` and ``failed`` of each.

    Its mean is the rate of all documents; its width is how much more the hosts
    differ than chance alone would make them (method of moments).
    """
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts")).first()
    if not total["n"]:
        return 1.0, 1.0
    mean = (total["failed"] + 0.5) / (total["n"] + 1)
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("failed") / F.col("n") - mean, F.lit(2)))).first()[0]
    chance = total["hosts"] - 1
    alike = (spread / (mean * (1 - mean)) - chance) / max(total["n"] - total["hosts"], 1)
    strength = min(max(1 / max(alike, 1e-9) - 1, LEAST_PRIOR), MOST_PRIOR)
    return mean * strength, (1 - mean) * strength


def host_rates(judged: DataFrame, host_col: str) -> DataFrame:
    """(host, n, failed, rate) of every host, ``rate`` being the failure rate drawn towards that of all hosts."""
    hosts = cut_lineage(judged.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host")).agg(
        F.count("*").alias("n"), F.count_if(F.size("failures") > 0).alias("failed")))
    a, b = failure_prior(hosts)
    return hosts.withColumn("rate", (F.col("failed") + a) / (F.col("n") + a + b))


def quality_verdicts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     worst_rate: float = 0.5) -> DataFrame:
    """Which documents to keep, with the counts and rules behind it.

    A document goes when it fails one of the strict rules, or one of the host rules
    on a host whose rate of failing documents is above ``worst_rate``.  One that fails no rule
    stays wherever it comes from.

    Returns one row per document row: (id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, failures, host_rate); ``failures`` names the rules
    that it fails, ``host_rate`` is null on hosts that are not above the limit.

    Null and empty texts have no words and fail.  Repeated rows are judged one by
    one.  Documents without a host face the strict rules only.  An empty table gives
    an empty result; other columns are not read.
    """
    counts = documents.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"),
                              F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"), *text_counts(F.col(text_col)))
    counts = counts.select("id", "host", "words.*", "lines.*", "n_symbols", (F.col("n_chars") - F.col("words.spaces")).alias("word_chars"))
    rules = STRICT_RULES | HOST_RULES
    failures = F.filter(F.array(*(F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items())), lambda x: x.isNotNull())
    strict = F.array(*map(F.lit, STRICT_RULES))
    judged = cut_lineage(counts.withColumn("failures", failures).withColumn("base_failed", F.arrays_overlap("failures", strict)))
    bad = (host_rates(judged, "host").where(F.col("rate") > worst_rate)
           .select(F.col("host").alias("bad_host"), F.col("rate").alias("host_rate"),
                   F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("bad_part")))
    part = F.pmod(F.xxhash64("id", "n_words", "word_chars"), F.lit(SPREAD))
    kept = ~F.col("base_failed") & (F.col("host_rate").isNull() | (F.size("failures") == 0))
    return (judged.withColumn("part", part).join(bad, F.expr("host = bad_host and part = bad_part"), "left")
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", kept.alias("kept"), "failures", "host_rate"))


def document_quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document, its source being the host."""
    return quality_verdicts(read_table(spark, root, "documents"))
