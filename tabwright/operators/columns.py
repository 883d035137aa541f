"""Column selection, renaming, insertion and casting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and punctuation are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference by exact name, safe for names holding dots."""
    return F.col(quote(name))


def _check_known(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the order given."""
    _check_known(df, names)
    return df.select(*[col(n) for n in names])


def select_by_prefix(df: DataFrame, ids: Sequence[str], prefix: str) -> DataFrame:
    """Keep the id columns and every column whose name starts with ``prefix``."""
    matches = [c for c in df.columns if c.startswith(prefix) and c not in ids]
    return select_columns(df, [*ids, *matches])


def select_by_position(df: DataFrame, step: int, start: int = 0) -> DataFrame:
    """Keep every ``step``-th column, starting at position ``start``."""
    if step < 1:
        raise ValueError("step must be positive")
    return df.select(*[col(c) for c in df.columns[start::step]])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named columns; unknown names are an error, not a no-op."""
    _check_known(df, names)
    return df.drop(*names)


def rename_positional(df: DataFrame, names: Sequence[str],
                      labels: Mapping[str, str] | None = None) -> DataFrame:
    """Replace all column names by position.

    ``labels`` optionally maps a new name to a display label, kept in the
    column's metadata rather than in its name.
    """
    if len(names) != len(df.columns):
        raise ValueError(
            f"{len(names)} names given for {len(df.columns)} columns")
    out = df.toDF(*names)
    for name, label in (labels or {}).items():
        out = out.withMetadata(name, {"label": label})
    return out


def rename_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename some columns; names not in the table are an error."""
    _check_known(df, list(mapping))
    return df.withColumnsRenamed(dict(mapping))


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each repeated name, in the original order.

    Names that differ only by case are rejected, since Spark resolves
    names case-insensitively and could not tell them apart.
    """
    seen: dict[str, str] = {}
    keep: list[int] = []
    for i, name in enumerate(df.columns):
        low = name.lower()
        if low in seen:
            if seen[low] != name:
                raise ValueError(f"columns differ only by case: {seen[low]!r}, {name!r}")
            continue
        seen[low] = name
        keep.append(i)
    temp = [f"_c{i}" for i in range(len(df.columns))]
    renamed = df.toDF(*temp)
    return renamed.select(*[F.col(temp[i]).alias(df.columns[i]) for i in keep])


def insert_column(df: DataFrame, position: int, name: str, expr: Column) -> DataFrame:
    """Add a computed column at a 0-based position among the existing ones."""
    cols = [col(c) for c in df.columns if c != name]
    position = max(0, min(position, len(cols)))
    return df.select(*cols[:position], expr.alias(name), *cols[position:])


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient: bool = False) -> DataFrame:
    """Cast many columns from a name-to-type map.

    Strict by default: text that is not a valid value raises, as ANSI casts
    do.  With ``lenient=True`` such values become null instead.  Missing
    values stay null for every type.
    """
    _check_known(df, list(types))
    if lenient:
        exprs = {c: F.expr(f"try_cast({quote(c)} AS {t})") for c, t in types.items()}
    else:
        exprs = {c: col(c).cast(t) for c, t in types.items()}
    return df.withColumns(exprs)
