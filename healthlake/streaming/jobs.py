"""Streaming jobs over extract files as they land.

Both jobs run as Structured Streaming queries with a checkpoint in the lake
and an ``availableNow`` trigger: each run processes every file that has
arrived since the last committed batch and stops.  A run that is stopped part
way resumes from its checkpoint, so no file is processed twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.operators.cleanse import cleanse
from healthlake.operators.model import project_entity
from healthlake.plans.inputs import cleansed_sql
from healthlake.plans.workflow import STAGE_SURVEY_YEARS_SQL
from healthlake.sources.lake import Lake
from healthlake.streaming.extracts import read_extract_stream

#: Version of each streaming query's shape; a checkpoint only fits the shape
#: that wrote it, so a changed query starts a new checkpoint.
CHECKPOINT_VERSION = "v1"

#: State store that keeps large state on local disk rather than the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_stage_extracts(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append arriving extract files to the staging table, each file exactly once.

    The file sink records every committed batch in its own log and the
    checkpoint records which files were read, so reruns and restarts neither
    lose nor repeat a file.  Returns the staging table's rows.
    """
    lake = Lake.for_source(spark, source_dir)
    out = lake.path("stream_staging")
    query = (
        read_extract_stream(spark, source_dir, files_per_batch=files_per_batch)
        .writeStream.format("parquet")
        .partitionBy("YEAR")
        .option("path", out)
        .option("checkpointLocation", lake.path(f"_checkpoints/stream_staging.{CHECKPOINT_VERSION}"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    staged_rows = spark.read.schema(S.extract_schema(with_year=True)).parquet(out)
    return staged_rows.select(F.col("YEAR").cast("long").alias("YEAR"), *S.EXTRACT_COLUMNS)


def tobacco_state_averages(rows: DataFrame) -> DataFrame:
    """Per state: kept tobacco rows and their mean cleansed codes."""
    return rows.groupBy("_STATE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        *[F.avg(c).alias(c) for c in S.TOBACCO_USE.answers],
    )


def stream_state_tobacco(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep per-state tobacco averages current while 2011-2013 interview rows stream in.

    Each row is cut to the tobacco columns and rounded; a row equal to any
    earlier one is dropped however late it comes, and kept rows are cleansed.
    Dropping repeats needs the de-duplication state kept for the whole stream
    (in the RocksDB state store, checkpointed with the query).  After every micro-batch the complete
    per-state result replaces the ``stream_state_tobacco`` table.
    """
    lake = Lake.for_source(spark, source_dir)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = read_extract_stream(spark, source_dir, S.MODEL_YEARS, files_per_batch)
    # Repeats are dropped on the rounded rows, then cleansed: the same order
    # as the batch model, so the figures equal those of the cleansed table.
    tobacco = cleanse(project_entity(rows, S.TOBACCO_USE).dropDuplicates(), S.TOBACCO_USE)
    table = "stream_state_tobacco"

    def publish(batch: DataFrame, batch_id: int) -> None:
        lake.write_table(batch, table, partition_by=())

    query = (
        tobacco_state_averages(tobacco)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", lake.path(f"_checkpoints/{table}.{CHECKPOINT_VERSION}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # The batches were written through the stream's own session; drop this
    # session's cached listing of the table before reading it (or attach the
    # table if an earlier session wrote it and this run had nothing new).
    if lake.exists(table):
        spark.catalog.refreshTable(f"{lake.database}.{table}")
    return lake.read_table(table, ("_STATE", "ROWS") + S.TOBACCO_USE.answers)


# -- final results as SQL over the extract tables, once every file has arrived -------
STREAM_STAGE_EXTRACTS_SQL = STAGE_SURVEY_YEARS_SQL

STREAM_STATE_TOBACCO_SQL = (
    'SELECT _STATE, count(*) AS "ROWS", '
    + ", ".join(f"avg({c}) AS {c}" for c in S.TOBACCO_USE.answers)
    + f" FROM ({cleansed_sql(S.TOBACCO_USE)}) GROUP BY _STATE"
)
