"""The nightly refresh: ingest, update state and history, rebuild reports.

All nights share one lasting folder.  The listing state is merged with each
night's pages; the other tables are written anew, each into a folder of its
own, and ``finished`` records which folder is current once it is complete.  So
a failed night leaves the last complete tables readable, and running it again
under the same name resumes at the stage that failed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans import deals as D
from hearth.plans import listings as L
from hearth.plans import prices as P
from hearth.plans.state import ListingState
from hearth.sources import load
from hearth.sources.tables import table_path

FINISHED = "night string, table_name string, path string, n_rows bigint, finished_at timestamp"


class NightlyRun:
    """One night's refresh of the tables in ``out`` from the raw tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, out: str, night: str):
        self.spark, self.tables_dir, self.out, self.night = spark, tables_dir, out.rstrip("/"), night

    def finished(self) -> DataFrame:
        """Every table that any night completed, with its folder and number of rows."""
        try:
            return self.spark.read.schema(FINISHED).parquet(f"{self.out}/finished")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], FINISHED)

    def run(self) -> DataFrame:
        """Run the stages this night has not finished; one row per table with its row count."""
        stages: list[tuple[tuple[str, ...], Callable[[str], list[tuple[str, int]]]]] = [
            (("listing_pages_clean", "listing_pages_quarantine"), self._ingest),
            (("listing_state",), self._state),
            (("price_history",), self._history),
            (("district_month_report",), self._month_report),
            (("city_year_summary",), self._city_year),
        ]
        tonight = self.finished().where(F.col("night") == self.night)
        self.done = {r.table_name: (r.path, r.n_rows) for r in tonight.collect()}
        for tables, stage in stages:
            if all(t in self.done for t in tables):
                continue
            written = stage(f"{self.out}/{tables[0]}/{self.night}-{uuid.uuid4().hex[:8]}")
            rows = [(self.night, t, path, n) for t, (path, n) in zip(tables, written, strict=True)]
            log = self.spark.createDataFrame(rows, "night string, table_name string, path string, n_rows bigint")
            log.coalesce(1).withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(f"{self.out}/finished")
            self.done |= dict(zip(tables, written, strict=True))
        counts = [(t, self.done[t][1]) for tables, _ in stages for t in tables]
        return self.spark.createDataFrame(counts, "table_name string, n_rows bigint")

    def _load(self, name: str) -> DataFrame:
        return load(self.spark, self.tables_dir, name)

    def _written(self, df: DataFrame, path: str) -> list[tuple[str, int]]:
        return [(path, self.spark.read.schema(df.schema).parquet(path).count())]

    def _ingest(self, path: str) -> list[tuple[str, int]]:
        _, counts = L.ingest_listing_pages(self.spark, table_path(self.tables_dir, "listing_pages"), self._load("districts"), path)
        return [(f"{path}/listing_pages_clean", counts["valid"]), (f"{path}/listing_pages_quarantine", counts["quarantined"])]

    def _state(self, path: str) -> list[tuple[str, int]]:
        state = ListingState(self.spark, f"{self.out}/listing_state")
        if state.version() is None:
            state.create(self._load("listing_pages"), self.night)
        else:
            state.merge_batch(self._load("listing_pages"), self.night)
        return [(state.root, state.read().count())]

    def _history(self, path: str) -> list[tuple[str, int]]:
        history = P.clean_price_history(self._load("price_changes"))
        P.write_price_history(history, path)
        return self._written(history, path)

    def _pages(self) -> DataFrame:
        """This night's ingested fetches; reports need no more of the raw pages."""
        return L.read_ingested(self.spark, self.done["listing_pages_clean"][0].rsplit("/", 1)[0])

    def _month_report(self, path: str) -> list[tuple[str, int]]:
        report = D.district_month_report(self._load("deals"), self._pages(), self._load("districts"))
        D.write_partitioned_by_month(report, path)
        return self._written(report, path)

    def _city_year(self, path: str) -> list[tuple[str, int]]:
        summary = D.city_year_summary(self._load("deals"), self._pages(), self._load("districts"))
        summary.write.parquet(path)
        return self._written(summary, path)


def nightly_market_refresh(spark: SparkSession, tables_dir: str, out: str, night: str) -> DataFrame:
    """Run (or resume) the refresh named ``night`` into ``out``; one row per table with its row count.

    A new name takes in whatever was added to the input since; with unchanged
    input the tables come out the same.
    """
    return NightlyRun(spark, tables_dir, out, night).run()
