"""Submitted-list analyses: element types, mean-or-zero, type counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.json_types import element_types, numbers_or_nulls
from tabwright.io import read_table


def build_element_types(samples: DataFrame) -> DataFrame:
    """Per sample, the type names of its list elements in order."""
    return samples.select("sample_id", element_types(F.col("items")).alias("types"))


def list_element_types_query(spark: SparkSession, root: str) -> DataFrame:
    """Element types of every submitted list."""
    return build_element_types(read_table(spark, root, "list_samples"))


def build_mean_or_zero(samples: DataFrame) -> DataFrame:
    """Sum over count for lists of numbers and nulls: 0 when empty, null if any is null."""
    nums = samples.select("sample_id", numbers_or_nulls(F.col("items")).alias("v")).where(
        F.col("v").isNotNull())
    n = F.size("v").cast("bigint")
    total = F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x)
    mean = (F.when(n == 0, F.lit(0.0))
            .when(F.exists("v", lambda x: x.isNull()), F.lit(None).cast("double"))
            .otherwise(total / n))
    return nums.select("sample_id", n.alias("n"), mean.alias("mean_or_zero"))


def list_mean_or_zero_query(spark: SparkSession, root: str) -> DataFrame:
    """Mean-or-zero of every numeric list."""
    return build_mean_or_zero(read_table(spark, root, "list_samples"))


def build_type_counts(samples: DataFrame) -> DataFrame:
    """Occurrences of each element type, and the number of lists holding it."""
    t = build_element_types(samples).where(F.col("types").isNotNull())
    per_list = t.select("sample_id", F.explode("types").alias("type")).groupBy("sample_id", "type") \
        .agg(F.count(F.lit(1)).alias("_n"))
    return per_list.groupBy("type").agg(F.sum("_n").cast("bigint").alias("elements"),
                                        F.count(F.lit(1)).alias("lists"))


def list_type_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """How often each element type occurs across all lists."""
    return build_type_counts(read_table(spark, root, "list_samples"))


# DuckDB statements of what the list queries return, over tables registered by name.
_ELEMENTS_CTE = """
WITH s AS (SELECT sample_id, items FROM list_samples
           WHERE items IS NOT NULL AND json_valid(items) AND json_type(items) = 'ARRAY'),
e AS (SELECT sample_id, i, json_extract(items, '$[' || i || ']') AS el
      FROM s, range(CAST(json_array_length(items) AS BIGINT)) t(i)),
t AS (SELECT sample_id, i,
             CASE json_type(el) WHEN 'BIGINT' THEN 'int' WHEN 'UBIGINT' THEN 'int'
                  WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'str' WHEN 'BOOLEAN' THEN 'bool'
                  WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'dict' END AS type
      FROM e)
"""

LIST_ELEMENT_TYPES_SQL = _ELEMENTS_CTE + """
SELECT l.sample_id,
       CASE WHEN l.items IS NULL OR NOT json_valid(l.items) OR json_type(l.items) <> 'ARRAY' THEN NULL
            ELSE coalesce((SELECT list(type ORDER BY i) FROM t WHERE t.sample_id = l.sample_id),
                          CAST([] AS VARCHAR[])) END AS types
FROM list_samples l
"""

LIST_TYPE_COUNTS_SQL = _ELEMENTS_CTE + """
SELECT type, count(*) AS elements, count(DISTINCT sample_id) AS lists FROM t GROUP BY type
"""
