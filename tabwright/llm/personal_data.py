"""Find personal data in texts, with labelers that vote and a classifier that learns from them.

Well-formed addresses and numbers (the base kinds) always count.  Looser
candidates - numbers without a country code, spelled-out addresses, keys in
assignments - are voted on by labelers: their form, word lists and the text
around them.  Expectation-maximisation estimates how reliable each labeler is
from how they agree over all candidates, and a logistic classifier trained on
the resulting probabilities decides.  All work on texts is in Spark SQL
expressions; only a table of vote patterns, whose size is fixed by the number of
labelers, reaches the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.io import read_table
from tabwright.runtime import cut_lineage

_NAME = "A-Za-z0-9._%+-"

#: Kinds in the order that breaks ties: name, pattern, characters without which a text has none.
#: A match can only begin where its first run of characters does, or where the last match ended;
#: saying so, and never giving characters back, keeps the search linear in the text.
BASE_KINDS = [
    ("email", rf"(?:(?<![{_NAME}])|\G)[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", "."),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", None),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
]
LOOSE_KINDS = [
    ("local_phone", r"(?<![0-9+().-])(?<![0-9+)] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", None),
    ("spelled_email", r"(?<![A-Za-z0-9.])[A-Za-z0-9._-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}+"
                      r"(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]{1,63}+)++", "at"),
    ("key", r"(?<![A-Za-z0-9_])(?<=[=:] ?[\"'])[A-Za-z0-9_+/-]{20,200}+(?=[\"'])", None),
]

#: Words before a span that speak for each loose kind.
CONTEXT_WORDS = {
    "local_phone": "phone|call|tel|mobile|cell|fax|ring|text",
    "spelled_email": "mail|contact|write|reach|address|ask",
    "key": "token|secret|password|passwd|key|credential|auth",
}


@dataclass
class SpanClassifier:
    """Weights of the labelers' votes and a bias."""

    weights: list[float]
    bias: float

    def probability(self, votes: list[Column]) -> Column:
        z = F.lit(self.bias)
        for weight, vote in zip(self.weights, votes):
            z = z + weight * vote
        return 1 / (1 + F.exp(-z))


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of up to 19 digits has a right check digit."""
    padded, total = F.lpad(digits, 20, "0"), F.lit(0)
    for i in range(20):
        d = F.substring(padded, i + 1, 1).cast("int")
        total = total + (F.when(d > 4, 2 * d - 9).otherwise(2 * d) if i % 2 == 0 else d)
    return total % 10 == 0


def _well_formed(kind: Column, match: Column) -> Column:
    """Whether a match of a base kind holds what it seems to be."""
    n = F.length(_digits(match))
    small = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return (F.when(kind == "ip", match.rlike(rf"\A{small}(?:\.{small}){{3}}\z"))
            .when(kind == "card", n.between(12, 19) & passes_luhn(_digits(match)))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def _matches(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All matches with their places: (id, print, kind, nr, start, end, match, before), nr the kind's order.

    Each document also has a row per copy without a kind, so that none gets lost.
    """
    text = F.col("text")
    found = []
    for nr, (kind, pattern, needs) in enumerate(BASE_KINDS + LOOSE_KINDS):
        all_of = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        found.append(F.struct(F.lit(nr).alias("nr"), F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern"),
                              (all_of if needs is None else F.when(F.contains(text, F.lit(needs)), all_of)).alias("all")))
    nothing = F.struct(F.lit(-1).alias("nr"), F.lit(None).cast("string").alias("kind"), F.lit("").alias("pattern"),
                       F.lit(None).cast("array<string>").alias("all"))
    per_kind = (documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                .select("id", F.xxhash64("text").alias("print"), "text", F.explode(F.array(nothing, *found)).alias("f"))
                .where("f.nr < 0 or size(f.all) > 0"))
    # What a text leaves when it is split at the matches tells where they stand.
    gaps = None
    for nr, (_, pattern, _) in enumerate(BASE_KINDS + LOOSE_KINDS):
        split = F.split("text", pattern, -1)
        gaps = F.when(F.col("f.nr") == nr, split) if gaps is None else gaps.when(F.col("f.nr") == nr, split)
    placed = (per_kind.select("id", "print", "f.nr", "f.kind", "f.all", gaps.alias("gaps"))
              .select("id", "print", "nr", "kind", "gaps", F.posexplode_outer("all").alias("i", "match"))
              .select("id", "print", "nr", "kind", "i", "match", F.length(F.get("gaps", F.col("i"))).alias("gap"),
                      F.right(F.get("gaps", F.col("i")), F.lit(40)).alias("before"))
              .repartition("id", "print"))
    copies = Window.partitionBy("id", "print", "nr", "i").orderBy("i")
    so_far = Window.partitionBy("id", "print", "nr").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("match")
    return (placed.withColumn("copy", F.row_number().over(copies)).where("nr < 0 or copy = 1")
            .withColumn("end", F.sum(F.col("gap") + size).over(so_far)).withColumn("start", F.col("end") - size)
            .select("id", "print", "nr", "kind", "start", "end", "match", "before"))


def _votes(kind: Column, match: Column, before: Column) -> list[Column]:
    """Each labeler's vote on a loose candidate: 1 for, -1 against, 0 if it can't tell."""
    lowered = F.lower(before)
    listed = F.lit(0)
    for name, words in CONTEXT_WORDS.items():
        listed = F.when(kind == name, F.when(lowered.rlike(words), 1).otherwise(0)).otherwise(listed)
    digits = F.length(_digits(match)) / F.length(match)
    form = (F.when(kind == "local_phone", F.when(match.rlike(r"^\(?[2-9]"), 1).otherwise(-1))
            .when(kind == "key", F.when((digits > 0.15) & match.rlike("[A-Za-z]"), 1).otherwise(-1))
            .otherwise(F.when(match.rlike(r"(?i)(?:com|org|net|edu|gov|[a-z]{2})$"), 1).otherwise(-1)))
    repeats = F.when(match.rlike(r"([A-Za-z0-9])\1{4}"), -1).otherwise(0)
    assigned = F.when(lowered.rlike(r"[=:] ?[\"']?$"), 1).when(lowered.rlike(r"[0-9][ .-]?$"), -1).otherwise(0)
    return [v.cast("int") for v in (form, listed, repeats, assigned)]


def train_span_classifier(patterns: list[tuple[list[int], int]], rounds: int = 50, prior: float = 0.5) -> SpanClassifier:
    """Learn from vote patterns and how often each occurs, without any true label.

    Expectation-maximisation finds each labeler's accuracy where it votes; the
    classifier is then fitted to the probabilities that follow.
    """
    n_votes = len(patterns[0][0]) if patterns else 4
    accuracy, belief = [0.7] * n_votes, prior
    probabilities: list[float] = []
    for _ in range(rounds):
        probabilities = []
        for votes, _n in patterns:
            odds = math.log(belief / (1 - belief)) + sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracy))
            probabilities.append(1 / (1 + math.exp(-odds)))
        for j in range(n_votes):
            right = sum(n * (p if votes[j] > 0 else 1 - p) for (votes, n), p in zip(patterns, probabilities) if votes[j])
            cast = sum(n for votes, n in patterns if votes[j])
            accuracy[j] = min(0.95, max(0.55, (right + 7) / (cast + 10)))  # labelers are better than chance
        total = sum(n for _, n in patterns)
        belief = min(0.9, max(0.1, (sum(n * p for (_, n), p in zip(patterns, probabilities)) + 5) / (total + 10)))
    weights, bias = [1.0] * n_votes, 0.0
    total = sum(n for _, n in patterns) or 1
    for _ in range(400):
        slope, lift = [0.001 * w for w in weights], 0.0
        for (votes, n), p in zip(patterns, probabilities):
            error = (1 / (1 + math.exp(-bias - sum(w * v for w, v in zip(weights, votes)))) - p) * n / total
            slope = [s + error * v for s, v in zip(slope, votes)]
            lift += error
        weights = [w - s for w, s in zip(weights, slope)]
        bias -= lift
    return SpanClassifier(weights, bias)


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       classifier: SpanClassifier | None = None, least: float = 0.6) -> DataFrame:
    """Spans of personal data in every document.

    Base kinds are e-mail addresses, IP addresses, card numbers with a right
    check digit and international phone numbers.  A loose candidate counts when
    the classifier gives it ``least`` or more and it overlaps no base span.
    Without a classifier, one is trained on all candidates of these documents.

    Returns one row per input row: (id, n_email, n_ip, n_card, n_phone,
    base_sha256, spans, found).  Spans are "kind:start:end" in code points, the
    end exclusive, ordered by start, then kind; ``found`` has them as
    structures.  Null texts are empty and have none.
    """
    matches = cut_lineage(_matches(documents, id_col, text_col))  # the texts are read once
    base = F.col("nr").between(0, len(BASE_KINDS) - 1)
    votes = _votes(F.col("kind"), F.col("match"), F.col("before"))
    if classifier is None:
        loose = matches.where(F.col("nr") >= len(BASE_KINDS)).select(F.array(*votes).alias("votes"))
        table = loose.groupBy("votes").agg(F.count("*").alias("n")).collect()  # at most 3 ** 4 rows
        classifier = train_span_classifier([(r["votes"], r["n"]) for r in sorted(table)])
    valid = matches.where(F.when(F.col("nr") < 0, True).when(base, _well_formed(F.col("kind"), F.col("match")))
                          .otherwise(classifier.probability(votes) >= least))
    by_start = Window.partitionBy("id", "print").orderBy("start", "nr")
    reached = F.max(F.when(base, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min(F.when(base, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    kept = valid.withColumn("free", free).where((F.col("nr") < len(BASE_KINDS)) | F.col("free"))

    span = F.struct("start", "nr", "end", "kind")
    rows = kept.groupBy("id", "print").agg(
        F.sum((F.col("nr") < 0).cast("int")).alias("copies"),
        *(F.sum((F.col("nr") == i).cast("long")).alias(f"n_{kind}") for i, (kind, _, _) in enumerate(BASE_KINDS)),
        F.array_sort(F.collect_list(F.when(F.col("nr") >= 0, span))).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    only_base = F.filter("found", lambda s: s["nr"] < len(BASE_KINDS))
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(F.col("id").alias(id_col), *(f"n_{kind}" for kind, _, _ in BASE_KINDS),
                    F.sha2(listed(only_base).cast("binary"), 256).alias("base_sha256"),
                    listed(F.col("found")).alias("spans"), "found"))


def document_personal_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, root, "documents")).drop("found")
