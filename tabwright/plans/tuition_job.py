"""The tuition study as one job: delivered files in, written tables out.

Directory and cost CSV folders are loaded with declared schemas (bad lines
quarantined, each file loaded once), the Varlist sheets of the dictionary
workbooks are loaded, and every step of the analysis is written as its own
table.  Outputs are overwritten as a whole, so a rerun with the same inputs
rewrites the same tables; a stopped run can simply be started again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans import tuition as tu
from tabwright.plans.workbooks import write_varlist_tables
from tabwright.schemas import (CHARGES_REQUIRED, CHARGES_SCHEMA, DIRECTORY_REQUIRED,
                               DIRECTORY_SCHEMA)
from tabwright.sources.csv_ingest import ingest_csv_folder, read_ingested


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def run_tuition_trends(spark: SparkSession, directory_csv: str, charges_csv: str,
                       workbooks: DataFrame, out_dir: str, state: str = tu.DEFAULT_STATE,
                       target: str = tu.DEFAULT_TARGET,
                       lon_band: tuple[float, float] = tu.DEFAULT_LON_BAND,
                       phrase: str = tu.DEFAULT_PHRASE, board: int = tu.DEFAULT_BOARD) -> DataFrame:
    """Run the whole tuition analysis and return the change leaderboard.

    Tables written under ``out_dir``: directory, charges (and their
    quarantines), varlist (and its quarantine), state_cost_panel,
    tuition_long, yearly_mean_tuition, peer_tuition_comparison,
    peer_latest_labels, tuition_change_by_school, tuition_change_extremes
    and tuition_change_leaders.
    """
    def p(name: str) -> str:
        return os.path.join(out_dir, name)

    ingest_csv_folder(spark, directory_csv, DIRECTORY_SCHEMA, DIRECTORY_REQUIRED,
                      p("directory"), p("directory_quarantine"), p("_checkpoints/directory"),
                      partition_by=["survey_year"])
    ingest_csv_folder(spark, charges_csv, CHARGES_SCHEMA, CHARGES_REQUIRED,
                      p("charges"), p("charges_quarantine"), p("_checkpoints/charges"))
    write_varlist_tables(workbooks, p("varlist"), p("varlist_quarantine"))

    directory = read_ingested(spark, p("directory"), DIRECTORY_SCHEMA)
    charges = read_ingested(spark, p("charges"), CHARGES_SCHEMA)
    _write(tu.build_state_cost_panel(directory, charges, state), p("state_cost_panel"))
    panel = spark.read.parquet(p("state_cost_panel"))
    years = tu.panel_years(panel)
    _write(tu.build_tuition_long(panel), p("tuition_long"))
    long = spark.read.parquet(p("tuition_long"))
    _write(tu.build_yearly_mean(long), p("yearly_mean_tuition"))
    _write(tu.build_peer_comparison(long, panel, lon_band, phrase, target),
           p("peer_tuition_comparison"))
    peers = spark.read.parquet(p("peer_tuition_comparison"))
    _write(tu.build_peer_latest_labels(peers, years[-1]), p("peer_latest_labels"))
    _write(tu.build_change_by_school(long, years), p("tuition_change_by_school"))
    change = spark.read.parquet(p("tuition_change_by_school"))
    _write(tu.build_change_extremes(change), p("tuition_change_extremes"))
    _write(tu.build_change_leaders(change, board), p("tuition_change_leaders"))
    return spark.read.parquet(p("tuition_change_leaders"))
