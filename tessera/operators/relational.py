"""Table-shaped operators: projection, renaming, typed constants, casts, unions,
deduplication, keyed counts and ordered limits.

Each takes and returns a DataFrame and names its columns by parameter, so it
works on any table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by an old-to-new mapping; unknown names are ignored."""
    return df.withColumnsRenamed(mapping)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns by name."""
    return df.drop(*names)


def constant_column(df: DataFrame, name: str, data_type: str, value=None) -> DataFrame:
    """Add a column holding one typed value, or a typed NULL."""
    return df.withColumn(name, F.lit(value).cast(data_type))


def cast_column(df: DataFrame, name: str, data_type: str, strict: bool = True) -> DataFrame:
    """Change a column's type. ``strict`` fails on bad input; otherwise bad input becomes NULL."""
    c = F.col(name)
    return df.withColumn(name, c.cast(data_type) if strict else c.try_cast(data_type))


def expression_filter(df: DataFrame, condition: str | Column) -> DataFrame:
    """Keep rows that satisfy a Spark SQL condition or a Column."""
    return df.where(condition)


def union_by_name(frames: Iterable[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Append tables by column name, padding absent columns with NULL; duplicates kept."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out


def union_by_position(frames: Iterable[DataFrame]) -> DataFrame:
    """Append tables by column position; duplicates kept."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def union_distinct(frames: Iterable[DataFrame]) -> DataFrame:
    """Set union by column name; NULL equals NULL when comparing rows."""
    return union_by_name(frames).distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates (NULLs compare equal)."""
    return df.distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], then: Sequence[str] = ()) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order``; NULL keys form one group.

    ``order`` entries are ascending sort expressions, compared left to right, and
    after them the columns ``then``, ascending with NULLs last. These pass through
    the shuffle once, as a part of the sort value from which the row is rebuilt.
    Implemented as a grouped minimum over a struct of the order expressions
    followed by the row, so map-side partial aggregation shrinks a hot key to
    one row per input partition before the shuffle; no task ever holds a whole
    group. The result is independent of input order whenever ``order`` plus
    the row is a total order.
    """
    payload = [c for c in df.columns if c not in keys and c not in then]
    sort_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    for i, c in enumerate(then):
        sort_fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_t{i}")]
    best = F.min(F.struct(*sort_fields, *[F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)])).alias("_best")
    place = {c: f"_best._t{i}" for i, c in enumerate(then)} | {c: f"_best._p{i}" for i, c in enumerate(payload)}
    return df.groupBy(*keys).agg(best).select(*[F.col(place.get(c, c)).alias(c) for c in df.columns])


def nulls_last(c: Column | str) -> list[Column]:
    """Sort expressions for ascending order with NULLs after every value."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def rank_of(c: Column | str, values: Sequence[str]) -> Column:
    """Position of a value in a fixed list (0-based); values not listed sort after."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.lit(len(values))
    for i in reversed(range(len(values))):
        expr = F.when(c == F.lit(values[i]), F.lit(i)).otherwise(expr)
    return expr


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key: the least by the remaining columns, NULL before any value.

    Repeatable, unlike ``dropDuplicates``, and pre-aggregated before the shuffle.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*payload)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def count_by_key(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Number of rows per key, partial counts combined map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def counts_by_value(df: DataFrame, column: str, values: Sequence[str], names: Sequence[str],
                    keys: Sequence[str] = ()) -> DataFrame:
    """Per key (or overall), count rows whose ``column`` equals each value; zeros included."""
    aggs = [F.count_if(F.col(column) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    return df.groupBy(*keys).agg(*aggs)


def top_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under a total order. Spark plans this as a top-k per
    partition followed by a final merge, so only n rows per task reach the merge."""
    return df.orderBy(*order).limit(n)


def transform_chain(df: DataFrame, *steps: Callable[..., DataFrame] | tuple) -> DataFrame:
    """Apply table functions in turn; a step may be ``(function, *args)``."""
    for step in steps:
        if isinstance(step, tuple):
            fn, *args = step
            df = df.transform(fn, *args)
        else:
            df = df.transform(step)
    return df


def sql_over_frames(spark, query: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL over named DataFrames, referenced as ``{name}`` in the text."""
    return spark.sql(query, **frames)
