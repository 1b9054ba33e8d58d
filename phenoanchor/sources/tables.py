"""Raw clinical tables, read with fixed schemas and never with type inference.

A folder of tables holds one ``<name>.parquet`` (or ``<name>.csv``) per table.
Codes keep their leading zeros because every text column stays a string.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoanchor.sources.views import csv_scan

RAW_SCHEMAS = {
    "patients": "row_id bigint, subject_id bigint, gender string, dob string, dod string",
    "admissions": (
        "row_id bigint, subject_id bigint, hadm_id bigint, admittime string, dischtime string, "
        "admission_type string, loaded_at timestamp"
    ),
    "diagnostics": (
        "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string, "
        "loaded_at timestamp"
    ),
    "prescriptions": (
        "row_id bigint, subject_id bigint, hadm_id bigint, startdate string, enddate string, "
        "drug_type string, drug string, dose_val_rx string, dose_unit_rx string, route string, "
        "loaded_at timestamp"
    ),
    "phenotype_anchors": "phenotype string, anchor string",
    "feature_lines": "line string",
}

TABLE_NAMES = tuple(RAW_SCHEMAS)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its fixed schema.

    The columns of a comma-separated file are found by their header names, in any
    order.  Extracts that a hospital exports by hand have no ``loaded_at``; it is null then.
    """
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    if fmt == "csv":
        texts = csv_scan(spark, path)
        if "loaded_at" in RAW_SCHEMAS[name] and "loaded_at" not in texts.columns:
            texts = texts.withColumn("loaded_at", F.lit(None))
        columns = [c.strip().split(" ") for c in RAW_SCHEMAS[name].split(",")]
        return texts.select(*[F.col(column).try_cast(kind).alias(column) for column, kind in columns])
    raise ValueError(f"unknown table format: {fmt}")


class RecordTables:
    """The raw tables of one folder, each read on first use."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def _read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name, self.fmt)

    @cached_property
    def patients(self) -> DataFrame:
        return self._read("patients")

    @cached_property
    def admissions(self) -> DataFrame:
        return self._read("admissions")

    @cached_property
    def diagnostics(self) -> DataFrame:
        return self._read("diagnostics")

    @cached_property
    def prescriptions(self) -> DataFrame:
        return self._read("prescriptions")

    @cached_property
    def phenotype_anchors(self) -> DataFrame:
        return self._read("phenotype_anchors")

    @cached_property
    def feature_lines(self) -> DataFrame:
        return self._read("feature_lines")
