"""Extract files as a stream: new yearly files are picked up as they land.

The stream finds Parquet files by the rule of the batch readers (a file or a
folder of part files per delivery, several deliveries per year) and reads them
under one declared schema (never inferred), so every file lines up by column
name and an older column spelling fills its canonical column.  The survey year
comes from each file's path.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthlake import schema as S
from healthlake.sources.extracts import conform_extract, extract_path, year_in_path


def stream_schema() -> T.StructType:
    """Every extract column, and every older spelling of one, as a nullable double."""
    names = list(S.EXTRACT_COLUMNS) + [a for a in S.COLUMN_ALIASES if a not in S.EXTRACT_COLUMNS]
    return T.StructType([T.StructField(n, T.DoubleType(), True) for n in names])


def extract_pattern(landing_dir: str, years: Iterable[int] | None = None) -> str:
    """Glob of the extract files under ``landing_dir`` (optionally some years only)."""
    return extract_path(landing_dir, "[0-9]" * 4 if years is None else "{" + ",".join(str(y) for y in years) + "}")


def read_extract_stream(
    spark: SparkSession, landing_dir: str, years: Iterable[int] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of extract rows with ``YEAR`` and the canonical columns.

    A micro-batch takes all files that have arrived, unless ``files_per_batch``
    cuts a backlog into steps that are committed one by one.
    """
    reader = spark.readStream.schema(stream_schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(extract_pattern(landing_dir, years))
    return conform_extract(raw, year_in_path(F.col("_metadata.file_path")))
