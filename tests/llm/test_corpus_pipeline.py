"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline
from pyspark.sql import functions as F
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string"
ENGLISH = "the weather was fine and the people of the town went out for a walk by the river number "
GERMAN = "das wetter war gut und die leute der stadt gingen an den fluss spazieren nummer "


def made_up_documents(labelled=True):
    """Short texts in two languages, one odd row of each kind, and a repeated row."""
    rows = [(i, (ENGLISH if i % 2 else GERMAN) + " ".join(f"w{i}x{k}" for k in range(12)), ("en" if i % 2 else "de") if labelled else None,
             f"s{i % 3}", 9, "own") for i in range(60)]
    return rows + [rows[0], (100, None, "en", None, None, None), (101, "", None, "s1", 0, None), (102, "123 456", None, "s1", 7, None)]


def own_words(text):
    """What a made-up text shares with no other."""
    return " ".join(text.split()[-12:])


def test_matrices_follow_the_written_order(spark, tmp_path):
    # Later files are larger, and Spark reads the largest first.
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.expr("repeat(sha2(string(id), 256), int(1 + id))").alias("text"))
    docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "docs"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        packed = corpus_pipeline.pack(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stretches = {}
    for m in sorted(packed, key=lambda m: m.sequence):
        stretches.setdefault(m.sequence >> 33, set()).update(s.id for row in m.segments for s in row)
    parts = list(stretches.values())
    assert len(parts) > 1 and set().union(*parts) == set(range(400))
    assert all(max(a) < min(b) for a, b in zip(parts, parts[1:]))


def test_language_stage_drops_what_has_no_language(spark):
    rows = made_up_documents()
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert sorted(map(tuple, kept.collect())) == sorted(rows[:61])


def test_an_unlabelled_corpus_stays_whole(spark):
    rows = made_up_documents(labelled=False)
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("rows", [made_up_documents(), []], ids=["odd rows", "empty"])
def test_every_stage_takes_odd_rows(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    spark.createDataFrame([(1, own_words(rows[5][1]) if rows else "a"), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        out = stage(spark, docs, str(tmp_path))
        got = sorted(map(tuple, out.collect()), key=str)
        assert out.columns == docs.columns and set(got) <= set(rows)
        gone = {"near_duplicates": 1, "decontamination": 1, "mixing": 0}[name] if rows else 0
        assert len(got) == len(rows) - gone, name


def test_the_whole_pipeline_packs_what_is_left(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, own_words(rows[5][1]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({s.id for m in packed for row in m.segments for s in row}) == [i for i in range(60) if i != 5]
    assert spark.read.parquet(str(tmp_path / "documents.parquet")).count() == len(rows)
