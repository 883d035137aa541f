"""tabwright: cleaning, reshaping and comparing tabular data with PySpark.

The library is a set of plain functions over Spark DataFrames:

* ``tabwright.sources``   -- typed ingest of CSV folders (with quarantine),
  HTML tables as a cell table, XLSX worksheets, generated grids.
* ``tabwright.operators`` -- column, filter, join, aggregate, ordering,
  window and reshape operators with explicit null, tie and order rules.
* ``tabwright.functions`` -- column expressions (percent change, money
  labels, JSON element types, name keys, web hosts, great-circle distance).
* ``tabwright.plans``     -- ready-made analyses over the directory, cost,
  fact-sheet, pepper, roster and list tables.
* ``tabwright.streaming`` -- Structured Streaming jobs that keep keyed
  tables current from streams of deliveries.
* ``tabwright.sinks``     -- keyed, bucketed Parquet tables with an
  idempotent merge.
"""

__version__ = "0.1.0"
