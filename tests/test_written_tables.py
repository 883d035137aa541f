"""Jobs that keep or publish tables: reruns, late rows and stopped runs.  All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
import pytest

from tabwright.plans import charges, directory, factsheet, revisions
from tabwright.schemas import CHARGES_SCHEMA
from tabwright.sinks.keyed_table import read_keyed
from tabwright.sinks.publication import publication, read_published

DAY = dt.datetime(2024, 1, 1)


def test_a_stopped_run_leaves_the_published_tables(spark, tmp_path):
    path = str(tmp_path / "p")
    assert read_published(spark, path, "a") is None
    with publication(spark, path) as version:
        version.write("b", version.write("a", spark.range(3)).where("id > 0"))
    with pytest.raises(ValueError):
        with publication(spark, path) as version:
            version.write("a", spark.range(9))
            raise ValueError("stopped")
    assert (read_published(spark, path, "a").count(), read_published(spark, path, "b").count()) == (3, 2)
    with publication(spark, path) as version:
        version.write("a", spark.range(4))
    assert read_published(spark, path, "a").count() == 4


def cost_rows(spark, rows):
    """Cost rows of (UNITID, day, tuition, flag); all other values are null or 1."""
    full = [{"UNITID": u, "loaded_at": DAY + dt.timedelta(days=d), "CHG2AY3": t, "PRMPGM": f, "TUITPL1": 1, "TUITPL2": 1, "TUITPL3": 1}
            for u, d, t, f in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in CHARGES_SCHEMA.names) for r in full], CHARGES_SCHEMA)


def log_of(spark, path):
    return sorted(((r.UNITID, (r.loaded_at - DAY).days, r.column_name, r.old_value, r.new_value)
                   for r in revisions.read_revisions(spark, path).collect()), key=str)


def test_late_submissions_correct_the_log(spark, tmp_path):
    rows_at, log_at = str(tmp_path / "rows"), str(tmp_path / "log")

    def deliver(*rows):
        revisions.log_revisions(spark, cost_rows(spark, rows), rows_at, log_at)
        return log_of(spark, log_at)

    first = deliver((1, 1, 10.0, 1), (1, 9, 20.0, 1), (2, 1, None, 1), (1, 9, 20.0, 1))
    assert first == [(1, 9, "CHG2AY3", 10.0, 20.0)]
    late = deliver((1, 5, 20.0, 0), (2, 2, 5.0, 1))
    assert late == [(1, 5, "CHG2AY3", 10.0, 20.0), (1, 5, "PRMPGM", 1.0, 0.0), (1, 9, "PRMPGM", 0.0, 1.0), (2, 2, "CHG2AY3", None, 5.0)]
    files = len(spark.read.parquet(log_at).inputFiles())
    assert deliver((1, 5, 20.0, 0), (2, 1, None, 1)) == late  # known rows write nothing
    assert len(spark.read.parquet(log_at).inputFiles()) == files
    assert deliver((3, 1, 1.0, 1), (3, 2, 2.0, 1), (3, 3, 1.0, 1))[-1] == (3, 3, "CHG2AY3", 2.0, 1.0)


def test_a_late_submission_can_make_an_entry_void(spark, tmp_path):
    rows_at, log_at = str(tmp_path / "rows"), str(tmp_path / "log")
    revisions.log_revisions(spark, cost_rows(spark, [(1, 3, 5.0, 1), (1, 4, 6.0, 1)]), rows_at, log_at)
    assert len(log_of(spark, log_at)) == 1
    revisions.log_revisions(spark, cost_rows(spark, [(1, 2, 6.0, 1), (1, 1, 6.0, 1)]), rows_at, log_at)
    assert log_of(spark, log_at) == [(1, 3, "CHG2AY3", 6.0, 5.0), (1, 4, "CHG2AY3", 5.0, 6.0)]


def test_current_costs_in_any_order_and_twice(spark, tmp_path):
    path = str(tmp_path / "t")
    for delivery in ([(1, 5, 3.0, 1)], [(1, 2, 9.0, 1), (2, 1, None, 1)], [(1, 5, 3.0, 1)]):
        charges.merge_current_charges(spark, cost_rows(spark, delivery), path)
        got = read_keyed(spark, path)
    assert sorted((r.UNITID, r.CHG2AY3) for r in got.collect()) == [(1, 3.0), (2, None)]


def test_orphans_move_to_quarantine(spark, tmp_path):
    rows = cost_rows(spark, [(1, 1, 1.0, 1), (7, 1, 1.0, 1), (7, 2, 1.0, 1), (7, 2, 1.0, 1)])
    with publication(spark, str(tmp_path / "p")) as version:
        charges.write_without_orphans(version, rows, spark.createDataFrame([(1,), (2,)], "UNITID long"))
    tables = {name: read_published(spark, str(tmp_path / "p"), name) for name in ("charges", "orphans", "orphan_summary")}
    assert [r.UNITID for r in tables["charges"].collect()] == [1] and tables["orphans"].count() == 3
    assert [tuple(r) for r in tables["orphan_summary"].collect()] == [(7, 3, DAY + dt.timedelta(days=2))]


def test_every_directory_row_is_clean_or_quarantined(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/institutions.parquet")
    with publication(spark, str(tmp_path / "p")) as version:
        directory.write_validated_directory(version, rows)
    key = ["UNITID", "survey_year", "loaded_at"]
    clean, bad = (read_published(spark, str(tmp_path / "p"), name).select(key) for name in ("clean", "failures"))
    assert bad.count() > 0 and clean.join(bad, key, "left_semi").count() == 0
    assert clean.union(bad.distinct()).exceptAll(rows.select(key).distinct()).count() == 0
    assert clean.count() + bad.distinct().count() == rows.select(key).distinct().count()


def test_history_follows_late_rows(spark, tmp_path):
    path, columns = str(tmp_path / "h"), "UNITID long, survey_year long, loaded_at long, INSTNM string, WEBADDR string, STABBR string"
    rows = [(1, 2021, 1, "A", None, "CO"), (1, 2022, 1, "B", None, "CO"), (2, 2021, 1, "X", None, "CO")]
    for known in (rows, rows, rows + [(1, 2022, 2, "A", None, "CO")], rows):  # the last run knows less than is held
        directory.merge_change_history(spark, spark.createDataFrame(known, columns), path)
        found = sorted((r.UNITID, r.version, r.first_year, r.last_year, r.INSTNM) for r in read_keyed(spark, path).collect())
        if known == rows and len(found) == 3:
            assert found == [(1, 1, 2021, 2021, "A"), (1, 2, 2022, 2022, "B"), (2, 1, 2021, 2021, "X")]
    assert found == [(1, 1, 2021, 2022, "A"), (2, 1, 2021, 2021, "X")]


def plain_report(bodies, latest):
    out = []
    for url, page in latest.items():
        mine = sorted((b for b in bodies if b.page_id == page), key=lambda b: b.body_idx)
        if mine:
            wide, dense = ([b for b in mine if b[c] is not None] for c in ("diameter", "density"))
            widest, most, least = (max(wide, key=lambda b: b.diameter, default=None), max(dense, key=lambda b: b.density, default=None),
                                   min(dense, key=lambda b: b.density, default=None))
            out.append((url, page, len(mine), widest and widest.name, most and most.name, most and most.gravity, least and least.name,
                        least and least.gravity, sum(b.RingSystem is True for b in mine), 1 + sum(b.Moons or 0 for b in mine)))
    return sorted(out, key=str)


def test_fact_sheet_report(spark, odd, tmp_path):
    pages = spark.read.parquet(f"{odd}/fact_pages.parquet")
    latest = {}
    for r in sorted(pages.select("url", "fetched_at", "page_id").collect(), key=lambda r: (r.fetched_at, r.page_id)):
        latest[r.url] = r.page_id
    want = plain_report(factsheet.typed_body_rows(spark, odd).collect(), latest)
    path = str(tmp_path / "job")
    for _ in range(2):
        assert sorted(map(tuple, factsheet.run_fact_sheet_report(spark, pages, path).collect()), key=str) == want
    assert read_published(spark, path, "bodies").select("page_id").distinct().count() == len(want) > 0
    assert read_published(spark, path, "failed_values").columns == ["page_id", "body_idx", "column", "raw"]


def test_single_answers_of_the_fact_sheets(spark):
    # Hand-worked: ties go to the first body, missing values never win.
    columns = "page_id long, body_idx int, name string, diameter double, density double, gravity double, Moons long, RingSystem boolean"
    bodies = spark.createDataFrame([
        (1, 1, "a", 5.0, 9.0, 1.0, 2, True), (1, 2, "b", 5.0, 3.0, None, None, False), (1, 3, "c", None, 9.0, 7.0, 3, None),
        (2, 1, "d", None, None, 1.0, None, None)], columns)
    assert [tuple(r) for r in factsheet.build_widest_body(bodies).collect()] == [(1, 1, "a", 5.0)]
    assert sorted(map(tuple, factsheet.build_density_extremes(bodies).collect())) == [(1, "max", 1, "a", 9.0, 1.0), (1, "min", 2, "b", 3.0, None)]
    assert sorted(map(tuple, factsheet.build_ringed_count(bodies).collect())) == [(1, 1), (2, 0)]
    assert sorted(map(tuple, factsheet.build_moon_total(bodies).collect())) == [(1, 6), (2, 1)]
    typed = bodies.withColumn("planet_type", F.expr("case body_idx when 1 then 'gas giant' when 2 then 'rocky' end")).withColumn("volume", F.col("diameter") * 2)
    assert sorted(map(tuple, factsheet.build_body_type_summary(typed).collect())) == [("gas giant", 2, 9.0, 10.0), ("rocky", 1, 3.0, 10.0)]
