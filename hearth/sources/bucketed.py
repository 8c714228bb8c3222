"""A Parquet table that is kept current by rewriting only the parts that change.

Rows are dealt into buckets by a hash of their key.  Changing a bucket writes its
rows to a new folder; then one small index file names the folders that count.
Readers see the table before or after a change and never in between, and a change
that fails half way leaves no trace in it, so it can be made again.

There must be one writer at a time.  It removes folders that it wrote and replaced
itself, one change later, so that readers can finish; what other runs wrote stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX = "bucket int, folder string, change long"


class BucketedTable:
    """The table at ``path`` with the columns ``schema`` (as DDL), in ``buckets`` parts by ``key``.

    The number of buckets belongs to the stored table and can't change later.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str = "listing_id", buckets: int = 32):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self._written: set[str] = set()
        self._last_index: str | None = None
        self._replaced: list[str] = []

    def bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def buckets_of(self, *changes: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``changes``."""
        found = set()
        for rows in changes:
            found |= {r[0] for r in rows.select(self.bucket()).distinct().collect()}  # at most ``buckets`` rows
        return sorted(found)

    def _index(self) -> tuple[int, dict[int, str]]:
        """The number of the last change, and the folder that counts for each filled bucket."""
        try:
            index = self.spark.read.schema(INDEX).option("recursiveFileLookup", True).parquet(f"{self.path}/index")
            last = index.agg(F.max("change")).first()[0]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        if last is None:
            return 0, {}
        rows = index.where((F.col("change") == last) & (F.col("bucket") >= 0)).collect()
        return last, {r.bucket: r.folder for r in rows}

    def rows(self, only: Iterable[int] | None = None) -> DataFrame:
        """The table's current rows, or those of some buckets."""
        folders = self._index()[1]
        wanted = folders if only is None else set(only) & set(folders)
        paths = [f"{self.path}/rows/{folders[b]}/bucket={b}" for b in sorted(wanted)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, touched: Iterable[int]) -> None:
        """Make ``rows`` the only ones in the buckets ``touched``; they must all belong there."""
        change, folders = self._index()
        folder = uuid.uuid4().hex
        target = f"{self.path}/rows/{folder}"
        columns = [f.name for f in self.spark.createDataFrame([], self.schema).schema]
        rows.select(*columns, self.bucket().alias("bucket")).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(target)
        self._written.add(folder)
        try:
            filled = {r.bucket for r in self.spark.read.schema("bucket int").option("basePath", target).parquet(f"{target}/bucket=*").distinct().collect()}
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":  # no rows are left
                raise
            filled = set()
        stay = {b: f for b, f in folders.items() if b not in set(touched)}
        # A row without bucket stands for the change itself, in case all buckets are empty.
        index = [(-1, "", change + 1), *((b, f, change + 1) for b, f in stay.items()), *((b, folder, change + 1) for b in filled)]
        self.spark.createDataFrame(index, INDEX).coalesce(1).write.parquet(f"{self.path}/index/{folder}")
        for part in self._replaced:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{part}")
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        self._replaced = [f"rows/{f}/bucket={b}" for b, f in folders.items() if b not in stay and f in self._written]
        self._replaced += [self._last_index] if self._last_index else []
        self._last_index = f"index/{folder}"
