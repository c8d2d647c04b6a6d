"""A store of runs: tables written run by run, of which only complete runs are read.

Each attempt at a run writes its tables into folders of its own.  The run counts once
its record is published, as the last step.  A run that stopped halfway therefore leaves
nothing that readers see, and can be tried again without removing anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from flagrun.sources.files import table_versions
from flagrun.sources.sinks import publish_json_table

RECORD = T.StructType([T.StructField(name, kind) for name, kind in (
    ("run_id", T.LongType()), ("attempt", T.StringType()), ("batch_id", T.LongType()),
    ("first_match_id", T.LongType()), ("last_match_id", T.LongType()), ("next_match_id", T.LongType()),
    ("tables", T.ArrayType(T.StringType())))])


class RunStore:
    """The runs below one folder.  Runs follow each other; only one writes at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def log(self) -> DataFrame:
        """One record per complete run."""
        folders = [folder for _, folder, done in table_versions(self.spark, f"{self.path}/runs") if done]
        if not folders:
            return self.spark.createDataFrame([], RECORD)
        return self.spark.read.schema(RECORD).json(folders)

    def records(self) -> list[Row]:
        """The complete runs, oldest first."""
        return self.log().orderBy("run_id").collect()

    def table(self, name: str, schema: T.StructType, run_id: int | None = None) -> DataFrame:
        """Rows of all complete runs, or of one, with the run's ``run_id``."""
        folders = [self._folder(name, r) for r in self.records()
                   if name in r.tables and run_id in (None, r.run_id)]
        fields = [f for f in schema.fields if f.name != "run_id"] + [T.StructField("run_id", T.LongType())]
        if not folders:
            return self.spark.createDataFrame([], T.StructType(fields))
        return (self.spark.read.schema(T.StructType(fields)).option("basePath", f"{self.path}/{name}")
                .parquet(*folders).select([f.name for f in fields]))

    def _folder(self, name: str, record) -> str:
        return f"{self.path}/{name}/run_id={record.run_id}/attempt={record.attempt}"

    def begin(self, run_id: int) -> "Run":
        return Run(self, run_id)


class Run:
    """One attempt at a run."""

    def __init__(self, store: RunStore, run_id: int):
        self.store, self.run_id, self.attempt = store, run_id, uuid.uuid4().hex[:12]
        self.tables: list[str] = []

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store one of the run's tables and read it back."""
        folder = self.store._folder(name, self)
        rows.drop("run_id").write.parquet(folder)
        self.tables.append(name)
        return self.store.spark.read.schema(rows.drop("run_id").schema).parquet(folder)

    def commit(self, **record) -> None:
        """Publish the run's record; from now on its tables are read."""
        values = {"run_id": self.run_id, "attempt": self.attempt, "tables": self.tables, **record}
        row = tuple(values.get(f.name) for f in RECORD.fields)
        publish_json_table(self.store.spark.createDataFrame([row], RECORD), f"{self.store.path}/runs")
