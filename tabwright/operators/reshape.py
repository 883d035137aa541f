"""Reshaping: melt, pivot, transpose and header promotion on cell tables, period change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType, StructType

from tabwright.operators.columns import col


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str],
         var_name: str = "variable", value_name: str = "value") -> DataFrame:
    """Wide to long, keeping missing values; one output row per input row and value column.

    Numbers of different types are cast to their widest common type.  Columns that
    have no type in common, such as numbers and texts, share a ``variant`` column, in
    which every value keeps its own type (see ``variant_get``).  Either way the
    unpivot is a shuffle-free ``Expand``.
    """
    types = {v: df.schema[v].dataType for v in values}
    if len(set(types.values())) > 1:
        if all(isinstance(t, NumericType) for t in types.values()):
            target = df.select(F.coalesce(*(col(v) for v in values)).alias("v")).dtypes[0][1]
            df = df.withColumns({v: col(v).cast(target) for v in values})
        else:
            df = df.withColumns({v: _as_variant(col(v), t) for v, t in types.items()})
    return df.unpivot([col(i) for i in ids], [col(v) for v in values], var_name, value_name)


def _as_variant(c: Column, kind: DataType) -> Column:
    return F.to_variant_object(c) if isinstance(kind, (ArrayType, MapType, StructType)) else c.cast("variant")


def pivot(df: DataFrame, index: Sequence[str], column: str, value: str,
          labels: Sequence) -> DataFrame:
    """Long to wide without aggregating: one output column per label.

    ``labels`` are the output columns, known in advance, so no data is
    collected to discover them.  A repeated (index, column) pair fails the
    job, as the source pivot does.  The pivot is one aggregation over the
    index using a conditional value per label.
    """
    keyed = (df.groupBy(*[col(c) for c in index], col(column))
             .agg(F.count(F.lit(1)).alias("_n"), F.first(col(value), ignorenulls=True).alias("_v")))
    keyed = keyed.withColumn(
        "_v", F.when(F.col("_n") > 1, F.raise_error(F.lit("pivot: repeated index and column pair")))
        .otherwise(F.col("_v")))
    return keyed.groupBy(*[col(c) for c in index]).agg(
        *[F.max(F.when(col(column) == F.lit(lab), F.col("_v"))).alias(str(lab)) for lab in labels])


def transpose_cells(cells: DataFrame, row: str = "row_idx", column: str = "col_idx") -> DataFrame:
    """Transpose every table of a cell table at once by swapping row and column indexes."""
    return cells.withColumnsRenamed({row: "_t", column: row}).withColumnRenamed("_t", column)


def pack(df: DataFrame, key: Sequence[str], columns: Sequence[str], packed: str) -> DataFrame:
    """One row per key with its rows' other columns as an array of structs."""
    return df.groupBy(*[col(k) for k in key]).agg(F.collect_list(F.struct(*[col(c) for c in columns])).alias(packed))


def promote_header(tables: DataFrame, table_key: Sequence[str], cells: str, row: str, column: str,
                   value: str, null_label: str, label: str = "label", packed: str = "facts") -> DataFrame:
    """Use the first column of each table's rows as labels (a sideways header).

    ``tables`` has one row per table, its ``cells`` an array of (row, column, value)
    structs; :func:`pack` makes one of a cell table.  The label of row r is its
    ``column == 0`` value; a null label becomes ``null_label``; when labels repeat, the
    lowest row with that label is used.  Output: one row per table and body column
    (>= 1) with the array ``packed`` of (label, value), one for each distinct label; the
    value is null when the cell is absent.

    Every step works within one row, so nothing is shuffled or sorted.
    """
    def once(expression: Column, use) -> Column:
        """``use`` of an expression that is evaluated a single time."""
        return F.transform(F.array(expression), use)[0]

    heads = F.transform(F.filter(cells, lambda x: x[column] == 0),
                        lambda x: F.struct(F.coalesce(x[value], F.lit(null_label)).alias("label"), x[row].alias("row")))
    firsts = once(F.array_sort(heads), lambda h: F.filter(
        h, lambda x, i: (i == 0) | (F.get(h, i - 1)["label"] != x["label"])))
    numbers = F.array_distinct(F.transform(F.filter(cells, lambda x: x[column] >= 1), lambda x: x[column]))

    def facts(own: Column, labels: Column) -> Column:
        return F.transform(labels, lambda f: F.struct(
            f["label"].alias(label), F.get(F.filter(own, lambda x: x[row] == f["row"]), F.lit(0))[value].alias(value)))

    bodies = once(firsts, lambda labels: F.transform(numbers, lambda n: F.struct(
        n.alias(column), once(F.filter(cells, lambda x: x[column] == n), lambda own: facts(own, labels)).alias(packed))))
    return tables.select(*[col(k) for k in table_key], F.inline(bodies))


def period_change(df: DataFrame, entity: str, period: str, value: str) -> DataFrame:
    """Absolute and percent change per entity from the table's first period to its last.

    The first and last periods are those of the whole table (even if all of
    their values are missing); entities missing either value are dropped.  A
    zero start gives a null percent.  Output: entity, start_value,
    end_value, abs_change, pct_change.
    """
    first = df.select(F.min(col(period))).scalar()
    last = df.select(F.max(col(period))).scalar()
    per = df.groupBy(col(entity)).agg(
        F.avg(F.when(col(period) == first, col(value))).alias("start_value"),
        F.avg(F.when(col(period) == last, col(value))).alias("end_value"))
    per = per.na.drop(subset=["start_value", "end_value"])
    return per.withColumns({
        "abs_change": F.col("end_value") - F.col("start_value"),
        "pct_change": F.try_divide(F.col("end_value") - F.col("start_value"),
                                   F.nullif(F.col("start_value"), F.lit(0.0))) * 100,
    })
