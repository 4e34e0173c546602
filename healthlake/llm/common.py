"""Helpers shared by the text operators: scratch tables, row keys, word rules."""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path on storage that every executor shares.

    It lies under ``spark.checkpoint.dir``.  Where that is unset (a session on
    one machine) the session gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = "file://" + tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to shared scratch storage and read back.

    Cuts the lineage, so that a lost executor costs a re-read and not a
    recomputation, and lets several later steps read the result.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(df: DataFrame) -> Column:
    """128 bits over all columns of a row: equal for rows that repeat exactly.

    Hashing skips nulls, so where they stand is hashed too.  Maps can't be
    hashed and count by their JSON, in which the order of the keys matters.
    """
    columns = [df[c] if "." not in c else df[f"`{c}`"] for c in df.columns]
    columns = [F.when(c.isNotNull(), F.to_json(F.struct(c), {"ignoreNullFields": "false"})) if "map<" in kind else c for c, (_, kind) in zip(columns, df.dtypes)]
    nulls = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit(1), nulls, *columns).alias("b"))


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Joins on equal keys, where null equals null; the keys come from ``left``."""
    others = [f"`{c}`" for c in right.columns if c not in keys]
    right = right.select(*others, *[F.col(k).alias(f"_right_{k}") for k in keys])
    condition = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(right, condition, how).drop(*[f"_right_{k}" for k in keys])
