"""Comma-separated files and other tables exposed to SQL under a name."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quotes_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the comma-separated file runs over the end of a line.

    Just then some line holds an odd number of quotes, since quotes within a field are doubled.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def csv_scan(spark: SparkSession, path: str, line_breaks: bool | None = None) -> DataFrame:
    """Read a comma-separated file with a header, every column as a string.

    Quoted fields may hold commas, quotes and, with ``line_breaks``, line breaks.  Those
    take one task for each file, while a file without them is split among
    many tasks; by default, a first pass over the lines finds out.  Spaces around
    values are kept, since trailing spaces make different drug names.
    """
    if line_breaks is None:
        line_breaks = quotes_line_breaks(spark, path)
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def view_name_for(path: str) -> str:
    """The view name a file gets by default: its last path element without extension."""
    base = posixpath.basename(path.rstrip("/"))
    return posixpath.splitext(base)[0]


def sql_view(spark: SparkSession, path: str, name: str | None = None, fmt: str | None = None) -> str:
    """Register the table at ``path`` as a temporary view and return its name."""
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    df = csv_scan(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
    name = name or view_name_for(path)
    df.createOrReplaceTempView(name)
    return name


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view: its name and the number of rows read through it."""
    parts = [
        spark.sql(f"SELECT COUNT(*) AS row_count FROM `{name}`").select(
            F.lit(name).alias("view_name"), F.col("row_count").cast("bigint")
        )
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


CLINICAL_SQL_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}"
    for name in ("patients", "admissions", "diagnostics", "prescriptions", "phenotype_anchors", "feature_lines")
)
