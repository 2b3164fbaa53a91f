"""Readers for the raw exports, each with its declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinilake.schemas import RAW_TABLES, REGION_LOOKUP


def read_export(
    spark: SparkSession,
    source_dir: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet``: all its columns in their order, the declared ones with their types.

    A missing declared column fails the read; columns added to the export are kept.
    """
    declared = {field.name: field for field in (schema if schema is not None else RAW_TABLES[name])}
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    found = spark.read.parquet(path).schema
    missing = sorted(set(declared) - set(found.names))
    if missing:
        raise ValueError(f"{path} lacks {', '.join(missing)}")
    return spark.read.schema(T.StructType([declared.get(field.name, field) for field in found])).parquet(path)


def seed_csv_load(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = REGION_LOOKUP,
) -> DataFrame:
    """Load a headed CSV seed.  With a schema, malformed rows and other headers fail the load."""
    reader = spark.read.option("header", "true").option("encoding", "UTF-8")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", "false").csv(path)


def seed_parquet_load(spark: SparkSession, path: str, schema: T.StructType = REGION_LOOKUP) -> DataFrame:
    """Load a Parquet seed.  Its columns must be those of the schema, in any order."""
    found = spark.read.parquet(path).schema.names
    if sorted(found) != sorted(schema.names):
        raise ValueError(f"{path} has the columns {', '.join(found)}, not {', '.join(schema.names)}")
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class ClinicSources:
    """The raw inputs of one run, as lazily read DataFrames."""

    providers: DataFrame
    patient_visits: DataFrame
    insurance_claims: DataFrame
    region_lookup: DataFrame
    roster_changes: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str, with_changes: bool = True) -> "ClinicSources":
        return cls(
            providers=read_export(spark, source_dir, "providers"),
            patient_visits=read_export(spark, source_dir, "patient_visits"),
            insurance_claims=read_export(spark, source_dir, "insurance_claims"),
            region_lookup=read_export(spark, source_dir, "region_lookup"),
            roster_changes=read_export(spark, source_dir, "roster_changes") if with_changes else None,
        )
