"""Written tables of a pipeline state folder: fact versions, quality log, commit markers.

A job never overwrites the table it reads. Each load writes the merged fact
table to a new version folder, then records a commit marker naming that
folder. Readers and restarts follow the markers, so a write that died halfway
is simply ignored and redone. All folders live under one state root on a
shared file system (normally below ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolake.schemas import FACT, QUALITY_LOG, QUALITY_LOG_COLUMNS

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("fact_path", T.StringType()),
        T.StructField("first_date", T.StringType()),
        T.StructField("last_date", T.StringType()),
        T.StructField("info", T.StringType()),
    ]
)


def read_if_written(spark: SparkSession, read: Callable[[], DataFrame], schema: T.StructType) -> DataFrame:
    """What ``read`` gives, or no rows if nothing has been written to its path yet. Other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class StateStore:
    """Versioned fact tables, an append-only quality log and commit markers under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # fact versions -------------------------------------------------------
    def fact_path(self, step: str) -> str:
        return f"{self.root}/fact/step={step}"

    def write_fact(self, fact: DataFrame, step: str) -> str:
        """Write a fact version to its own folder; a rerun of the same step replaces its partial output."""
        path = self.fact_path(step)
        fact.write.mode("overwrite").parquet(path)
        return path

    def read_fact(self, path: str) -> DataFrame:
        return self.spark.read.schema(FACT).parquet(path)

    # quality log ---------------------------------------------------------
    @property
    def quality_log_path(self) -> str:
        return f"{self.root}/quality_log"

    def append_quality_log(self, rows: DataFrame, batch: str) -> None:
        """Add one batch of quality-log rows.

        Each batch has its own sub-folder, so a batch that is redone after an
        interruption replaces its partial rows instead of adding them twice,
        while separate runs of the same day each add their own rows.
        """
        rows.select(*QUALITY_LOG_COLUMNS).write.mode("overwrite").parquet(
            f"{self.quality_log_path}/batch={batch}"
        )

    def read_quality_log(self, committed_only: bool = True, batch: str | None = None) -> DataFrame:
        schema = T.StructType([*QUALITY_LOG.fields, T.StructField("batch", T.StringType())])
        log = read_if_written(self.spark, lambda: self.spark.read.schema(schema).parquet(self.quality_log_path), schema)
        if batch is not None:
            log = log.where(F.col("batch") == batch)
        if committed_only:
            steps = self.commits().select(F.col("step").alias("batch"))
            log = log.join(steps, "batch", "left_semi")
        return log.select(*QUALITY_LOG_COLUMNS)

    # commits -------------------------------------------------------------
    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commit(self, step: str, fact_path: str, first_date: str, last_date: str, info: dict) -> None:
        row = [(step, fact_path, first_date, last_date, json.dumps(info, sort_keys=True, default=str))]
        self.spark.createDataFrame(row, _COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").json(
            f"{self.commits_path}/step={step}"
        )

    def commits(self) -> DataFrame:
        read = self.spark.read.schema(_COMMIT_SCHEMA)
        return read_if_written(self.spark, lambda: read.json(f"{self.commits_path}/*"), _COMMIT_SCHEMA)

    def last_commit(self) -> Row | None:
        last = self.commits().orderBy(F.desc("step")).limit(1).collect()
        return last[0] if last else None

    # other outputs of a step ---------------------------------------------
    def write_step(self, rows: DataFrame, name: str, step: str) -> None:
        """Write one step's rows of a table; a rerun of the step replaces its partial output."""
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/step={step}")

    def read_step(self, name: str, step: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/step={step}")

    def read_committed(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of a table from all committed steps."""
        with_step = T.StructType([*schema.fields, T.StructField("step", T.StringType())])
        read = self.spark.read.schema(with_step)
        rows = read_if_written(self.spark, lambda: read.parquet(f"{self.root}/{name}"), with_step)
        return rows.join(self.commits().select("step"), "step", "left_semi").select(*schema.fieldNames())
