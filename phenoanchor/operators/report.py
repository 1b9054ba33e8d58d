"""The per-phenotype report: top coefficients, the hold-out AUC, or an 'empty' placeholder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoanchor.functions.text import shortest_decimal

REPORT_SCHEMA = "phenotype string, kind string, rank int, name string, value double"
EMPTY_NAME = "Nan"
METRIC_NAME = "AUC"
SCORE_METRIC_NAME = "score AUC"


def report_rows(status: DataFrame, named_top: DataFrame, metrics: dict[str, DataFrame]) -> DataFrame:
    """Combine coefficient, metric and placeholder rows into one report.

    ``status`` has (phenotype, status); ``named_top`` has (phenotype, rank,
    name, weight); ``metrics`` has a table (phenotype, auc) for each metric name.
    """
    trained = status.where(F.col("status") == "train").select("phenotype")
    coefficients = named_top.join(trained, "phenotype", "left_semi").select(
        "phenotype",
        F.lit("coefficient").alias("kind"),
        F.col("rank").cast("int"),
        F.col("name"),
        F.col("weight").cast("double").alias("value"),
    )
    empty = status.where(F.col("status") == "empty").select(
        "phenotype",
        F.lit("empty").alias("kind"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(EMPTY_NAME).alias("name"),
        F.lit(0.0).alias("value"),
    )
    report = coefficients.unionByName(empty)
    for name, values in metrics.items():
        metric = trained.join(values, "phenotype", "left").select(
            "phenotype",
            F.lit("metric").alias("kind"),
            F.lit(None).cast("int").alias("rank"),
            F.lit(name).alias("name"),
            F.col("auc").cast("double").alias("value"),
        )
        report = report.unionByName(metric)
    return report


def report_text(report: DataFrame) -> DataFrame:
    """One ``(phenotype,name,value)`` line per report row, names verbatim and unquoted."""
    value = F.coalesce(shortest_decimal(F.col("value")), F.lit("null"))
    return report.select(
        F.concat(F.lit("("), F.col("phenotype"), F.lit(","), F.col("name"), F.lit(","), value, F.lit(")")).alias(
            "line"
        )
    )


def write_report_text(report: DataFrame, folder: str, mode: str = "errorifexists") -> DataFrame:
    """Write the text form of the report to ``folder`` and return the lines read back.

    ``mode`` is a Spark save mode: the default fails when the folder exists;
    'overwrite' replaces it explicitly.
    """
    report_text(report).write.mode(mode).text(folder)
    return report.sparkSession.read.text(folder).select(F.col("value").alias("line"))
