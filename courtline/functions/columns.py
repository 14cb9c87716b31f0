"""Small column helpers shared by the operators.

Wide operations (one expression per stat column) are written as SQL text and
handed to Spark in one call.  Building a ``Column`` object per stat costs a
round trip to the JVM each, which dominates planning time on 150-column tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> str:
    """Quote an identifier for SQL text; names such as ``fg%`` or ``mp.1`` stay whole."""
    return "`" + name.replace("`", "``") + "`"


def lit_str(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col(name: str) -> Column:
    """A column by its exact name."""
    return F.col(q(name))


def sql(df: DataFrame, text: str, **frames: DataFrame) -> DataFrame:
    """Run SQL text in which ``{df}`` (and any other named frame) is a DataFrame."""
    return df.sparkSession.sql(text, df=df, **frames)


def numeric_columns(df: DataFrame, names: Iterable[str] | None = None) -> list[str]:
    """Names of the numeric (not boolean, string or date) columns, in table order."""
    wanted = None if names is None else set(names)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and (wanted is None or f.name in wanted)
    ]


def unpivot_long(
    df: DataFrame, ids: Sequence[str], values: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Wide to long: one row per id and value column, nulls kept, values as double."""
    id_sql = ", ".join(q(c) for c in ids)
    if not values:
        return df.selectExpr(
            *[q(c) for c in ids],
            f"CAST(NULL AS STRING) AS {q(name_col)}",
            f"CAST(NULL AS DOUBLE) AS {q(value_col)}",
        ).where("false")
    pairs = ", ".join(f"named_struct('n', {lit_str(v)}, 'v', CAST({q(v)} AS DOUBLE))" for v in values)
    return sql(
        df,
        f"SELECT {id_sql}, t.n AS {q(name_col)}, t.v AS {q(value_col)} "
        f"FROM {{df}} LATERAL VIEW inline(array({pairs})) t",
    )
