"""Readers for the yearly survey extracts and the codebook.

Each survey year arrives as one wide file whose column order differs from
year to year, and one year publishes a column under an older name.  Every
reader here lines columns up by *name*, applies the canonical double schema
and tags rows with the survey year taken from the table name (``IYEAR`` is
the interview year, which is the next year for late interviews).
"""

from __future__ import annotations

import re
from functools import reduce
from typing import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S


#: Spark setting that tells jobs in which format the extracts arrive: parquet (default) or csv.
FORMAT_SETTING = "spark.healthlake.extracts.format"


def extract_format(spark: SparkSession) -> str:
    return spark.conf.get(FORMAT_SETTING, "parquet")


def extract_path(source_dir: str, year: int | str, fmt: str = "parquet") -> str:
    """Pattern of a year's extract files, the same for batch jobs and streams.

    A year comes as ``survey_<year>.<fmt>``, a file or a folder of part files,
    and may be followed by more, named ``survey_<year>_<anything>.<fmt>``.
    """
    return f"{source_dir.rstrip('/')}/survey_{year}{{.{fmt},_*.{fmt}}}"


def year_in_path(path: Column) -> Column:
    """The survey year in the path of an extract file or of a part file in its folder."""
    return F.regexp_extract(path, r"survey_(\d{4})(?:_[^/]*)?\.\w+(?:/[^/]+)?$", 1).cast("long")


def conform_extract(
    raw: DataFrame, year: int | Column | None, columns: Sequence[str] = S.EXTRACT_COLUMNS
) -> DataFrame:
    """Project a raw extract onto canonical staging columns (all, or ``columns``).

    Columns are matched by name; an aliased column (``EMPLOY1``) fills its
    canonical name, and a column the year does not publish becomes a null
    double.  ``year`` is a literal year or a column expression for it.
    """
    present: dict[str, list[str]] = {}
    for name in raw.columns:
        canonical = S.COLUMN_ALIASES.get(name, name)
        if canonical in S.EXTRACT_COLUMNS:
            present.setdefault(canonical, []).append(name)
    # One SQL projection: parsed once on the JVM rather than built column by
    # column from Python.
    exprs = []
    if isinstance(year, Column):
        raw = raw.withColumn("_survey_year", year.cast("long"))
        exprs.append("_survey_year AS YEAR")
    elif year is not None:
        exprs.append(f"CAST({int(year)} AS BIGINT) AS YEAR")
    for c in columns:
        # The canonical spelling first; an older spelling fills its nulls
        # (a schema declared over several years carries both).
        values = [f"CAST(`{n}` AS DOUBLE)" for n in sorted(present.get(c, []), key=lambda n: n != c)]
        if not values:
            exprs.append(f"CAST(NULL AS DOUBLE) AS `{c}`")
        elif len(values) == 1:
            exprs.append(f"{values[0]} AS `{c}`")
        else:
            exprs.append(f"coalesce({', '.join(values)}) AS `{c}`")
    return raw.selectExpr(*exprs)


def _csv_scans(spark: SparkSession, path: str) -> list[DataFrame]:
    """The CSV files of an extract as strings, one scan for all that share a header.

    Files may order their columns differently.  The part files of one folder
    come from one writer, so a folder's header is read once; should a part
    disagree with it after all, reading it fails.
    """
    reader = spark.read.option("header", True)
    folders = {re.sub(r"(/survey_[^/]*\.csv)/[^/]*$", r"\1", unquote(f)) for f in spark.read.text(path).inputFiles()}
    by_header: dict[tuple[str, ...], list[str]] = {}
    for folder in sorted(folders):
        by_header.setdefault(tuple(reader.csv(folder).columns), []).append(folder)
    schemas = {header: ", ".join(f"`{c}` string" for c in header) for header in by_header}
    return [reader.schema(schemas[h]).option("enforceSchema", False).csv(found) for h, found in by_header.items() if h]


def read_extract(
    spark: SparkSession, path: str, year: int | None = None, fmt: str | None = None,
    columns: Sequence[str] = S.EXTRACT_COLUMNS,
) -> DataFrame:
    """Read one yearly extract under the canonical double schema.

    CSV files are read with their header and without type inference (which
    would cost a second pass over the file and turns an all-blank column into
    strings); every column is then cast to double by name.  The format is that
    of the session's jobs unless given.
    """
    fmt = fmt or extract_format(spark)
    if fmt == "parquet":
        return conform_extract(spark.read.parquet(path), year, columns)
    if fmt == "csv":
        return reduce(DataFrame.unionByName, [conform_extract(raw, year, columns) for raw in _csv_scans(spark, path)])
    raise ValueError(f"unsupported extract format: {fmt}")


def read_extracts(
    spark: SparkSession,
    source_dir: str,
    years: Iterable[int] = S.STAGED_YEARS,
    fmt: str | None = None,
    columns: Sequence[str] = S.EXTRACT_COLUMNS,
) -> DataFrame:
    """Stack several yearly extracts by column name, with a ``YEAR`` column.

    Each year is its own scan, so Catalyst prunes columns and pushes filters
    into every file separately before the union.  ``columns`` limits the
    projection to what a job needs.
    """
    fmt = fmt or extract_format(spark)
    frames = [read_extract(spark, extract_path(source_dir, y, fmt), y, fmt, columns) for y in years]
    return reduce(DataFrame.unionByName, frames)


def read_raw_extract(spark: SparkSession, source_dir: str, year: int) -> DataFrame:
    """One yearly extract as published: its own column names and order, all doubles."""
    fmt = extract_format(spark)
    if fmt == "csv":
        raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), _csv_scans(spark, extract_path(source_dir, year, fmt)))
        return raw.select(*[F.col(c).cast("double").alias(c) for c in raw.columns])
    return spark.read.parquet(extract_path(source_dir, year))


#: Columns of the codebook, declared so that a CSV copy needs no type inference.
CODEBOOK_SCHEMA = (
    "variable string, first_year long, last_year long, code_low double, code_high double, "
    "meaning string, question string, note string"
)


def read_codebook(spark: SparkSession, source_dir: str) -> DataFrame:
    """The codebook: allowed code ranges per variable and year range."""
    path = f"{source_dir.rstrip('/')}/codebook"
    if extract_format(spark) == "csv":
        return spark.read.schema(CODEBOOK_SCHEMA).option("header", True).csv(f"{path}.csv")
    return spark.read.parquet(f"{path}.parquet")


def state_range(states: Iterable[int], column: str = "_STATE") -> Column:
    """A parquet-pushable predicate on the raw double that keeps every row
    whose rounded state code is one of ``states``.

    ``round(x) == s`` (halves away from zero) holds exactly for x in
    [s - 0.5, s + 0.5) when s > 0, (s - 0.5, s + 0.5] when s < 0 and
    (-0.5, 0.5) when s == 0; these plain comparisons reach the parquet
    reader and skip row groups by their min/max statistics.
    """
    c = F.col(column)
    preds = []
    for s in states:
        if s > 0:
            preds.append((c >= s - 0.5) & (c < s + 0.5))
        elif s < 0:
            preds.append((c > s - 0.5) & (c <= s + 0.5))
        else:
            preds.append((c > -0.5) & (c < 0.5))
    return reduce(lambda a, b: a | b, preds)
