"""The schema of every file of a table is checked, not only that of one."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.session import work_dir
from hearth.sources.tables import SchemaMismatch, read_parquet_checked

SCHEMA = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])


@pytest.mark.parametrize("odd", ["string(id) as a", "id as c"])
def test_one_file_with_another_schema(spark, odd):
    path = work_dir(spark, "files-test")
    good = spark.range(3).select(F.col("id").alias("a"), F.lit("x").alias("b"))
    good.coalesce(1).write.parquet(path)
    good.coalesce(1).write.mode("append").parquet(path)
    assert read_parquet_checked(spark, path, SCHEMA).count() == 6
    spark.range(1).selectExpr(odd).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_parquet_checked(spark, path, SCHEMA)
