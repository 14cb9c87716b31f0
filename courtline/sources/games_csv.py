"""Reading a team-game CSV written in the classic export layout.

The file has a leading unnamed row-number column, writes stats as box scores
head them (``fg%``, ``3p``, ``+/-``), and repeats some names: both box tables
have ``mp``, so each of its columns is there twice.  Columns are told apart by position
and get the names of the team-game table; a repeated one is the
advanced table's copy.  Texts come back as they were, with their commas, quotes,
line breaks and outer white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtline.functions.columns import q

TEXT_COLUMNS = {"team", "team_opp", "date"}
INTEGER_COLUMNS = {"export_row", "season", "total", "home", "total_opp", "home_opp", "index_opp"}
#: Reads a missing value as null and a quoted empty text as one: no cell holds the first.
CSV_OPTIONS = {"multiLine": True, "quote": '"', "escape": '"', "nullValue": "\ufdd0", "emptyValue": ""}


def export_name(name: str) -> str:
    """A CSV header as the team-game table names the column."""
    name = name.lower().replace("+/-", "plus_minus").replace("%", "_pct")
    return "fg3" + name[2:] if name.startswith("3p") else name


def export_names(header: list[str | None]) -> list[str]:
    """The column names of a file with this header."""
    out: list[str] = []
    for i, given in enumerate(header):
        name = export_name(given) if given else "export_row" if i == 0 else f"column{i}"
        if name in out:
            stat = name.removesuffix("_opp")
            name = stat + "_adv" + name[len(stat) :]
        if name in out:
            raise ValueError(f"column {given!r} is there more than twice")
        out.append(name)
    return out


def read_games_csv(spark: SparkSession, path: str) -> DataFrame:
    """The team-game CSV at ``path``: a file, or a folder of files that each have the header.

    A text may hold line breaks, so one file is read by one task; write a large export as many files.
    """
    first = spark.read.options(**CSV_OPTIONS).csv(path).first()
    names = export_names(list(first or []))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = spark.read.options(header=True, enforceSchema=True, **CSV_OPTIONS).schema(schema).csv(path)
    exprs = []
    for n in names:
        if n in TEXT_COLUMNS:
            exprs.append(q(n))
        elif n == "won":
            exprs.append("try_cast(won AS BOOLEAN) AS won")
        else:
            kind = "BIGINT" if n in INTEGER_COLUMNS else "DOUBLE"
            exprs.append(f"try_cast(try_cast({q(n)} AS DOUBLE) AS {kind}) AS {q(n)}")
    return raw.selectExpr(*exprs)
