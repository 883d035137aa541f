"""Quality rules against a plain count, and how hosts change the verdict.  All texts are made up for the tests."""

import collections
import random
import re

import pytest

from tabwright.llm import quality

WORD = re.compile("[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, n_words string, host string"


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_count(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choice(["a", "b", "é", "𝄞", " ", " ", "\n", "\t", "\x0b", "\r", "\x0c", "\xa0", "#", "<"])
                     for _ in range(pick.randint(0, 120))) for _ in range(300)]
    texts += [None, "", " \n ", "a", "a b", "a a a", "a a a a", "x\n\nx\n x", "a b c " * 70_000, " " * 500_000,
              " ".join(map(str, range(200_000)))]
    docs = spark.createDataFrame([(i, t, None, "x", "y") for i, t in enumerate(texts)], COLUMNS)
    got = {r[0]: tuple(r[1:]) for r in quality.quality_verdicts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def prose(i, extra=""):
    return " ".join(f"word{i}x{k}" for k in range(80)) + extra


def test_host_rules_count_on_bad_hosts_only(spark):
    spam = " $" * 20
    rows = [(i, prose(i, spam), "bad") for i in range(40)] + [(50, prose(50), "bad")]
    rows += [(100 + i, prose(i), f"good{i % 5}") for i in range(200)] + [(400, prose(1, spam), "good1")]
    rows += [(401, prose(1, spam), "tiny"), (402, prose(1, spam), None), (403, "too short", "good1"), (404, None, None), (50, prose(50), "bad")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], COLUMNS)
    got = quality.quality_verdicts(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} == {*range(40), 403, 404}
    assert {r.doc_id for r in got if r.base_failed} == {403, 404}
    assert [r.failures for r in got if r.doc_id == 400] == [["symbols"]]


def test_rates_of_small_hosts_lean_to_the_rate_of_all(spark):
    hosts = spark.createDataFrame([(f"h{i}", 1000, 100 + 20 * (i % 3)) for i in range(30)], "host string, n long, failed long")
    a, b = quality.failure_prior(hosts)
    assert a / (a + b) == pytest.approx(0.12, abs=0.001)
    assert (1 + a) / (1 + a + b) < 0.2
    assert quality.failure_prior(hosts.limit(0)) == (1.0, 1.0)


def test_an_empty_table_gives_an_empty_result(spark):
    assert quality.quality_verdicts(spark.createDataFrame([], COLUMNS)).count() == 0
