"""Parquet tables read under a declared schema.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a
folder of part files).  Reading checks the stored schema of every file
against the declared one from the footers only, so a producer that changes a column
type fails the job up front instead of producing wrong numbers later.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearth.schemas import TABLES


class SchemaMismatch(ValueError):
    """The stored columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_parquet_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet under ``schema``; fail when any of the files disagrees with it.

    A column that only some of the files lack reads as null there.
    """
    found = spark.read.parquet(path)
    stored = found.schema
    if len(found.inputFiles()) > 1:
        try:
            stored = spark.read.option("mergeSchema", True).parquet(path).schema
        except (PySparkException, Py4JJavaError) as e:
            if "CANNOT_MERGE_SCHEMA" not in str(e):
                raise
            raise SchemaMismatch(f"{path}: files differ in their schemas") from e
    if _shape(stored) != _shape(schema):
        raise SchemaMismatch(
            f"{path}: stored schema {stored.simpleString()} != declared {schema.simpleString()}"
        )
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one of the market tables from ``root`` under its declared schema."""
    return read_parquet_checked(spark, table_path(root, name), TABLES[name])
