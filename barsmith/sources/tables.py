"""Typed readers for the stored tables.

A reader compares the file's schema with the declared one and fails fast on a
missing column or a changed type, before any job reads the data. Only the
declared columns are selected, so Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barsmith.schema import TABLES


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Timestamps written without zone may surface as either timestamp type
    # depending on the writer; both hold UTC wall-clock values here.
    ts = (T.TimestampType, T.TimestampNTZType)
    return isinstance(found, ts) and isinstance(declared, ts)


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, declared: T.StructType, name: str) -> DataFrame:
    """Read a Parquet table, check it against ``declared`` and project it."""
    df = spark.read.parquet(path)
    check_schema(df, declared, name)
    cols = []
    for field in declared.fields:
        c = df[field.name]
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (``stored_bars``, ``trades`` ...) from a folder."""
    return read_table(spark, table_path(base_dir, name), TABLES[name], name)
