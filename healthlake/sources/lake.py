"""The survey lake: where staging, modelled, cleansed and report tables live.

A :class:`Lake` is a folder on shared storage plus a catalog database.  Every
table is an external Parquet table at ``<root>/<name>`` registered as
``<database>.<name>``, so a rerun can overwrite it in place and views can be
stored over it.  Entity tables are partitioned by ``_STATE``: a report on one
state reads one folder, and one state can be rebuilt without touching the
others.

The root defaults to a folder under ``spark.healthlake.root`` when that
setting is given, else under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), else under the SQL warehouse directory.  Set one of
them to shared storage on a cluster: the warehouse of an unconfigured session
is a folder on the local disk.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import time
from dataclasses import dataclass
from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from healthlake import schema as S


#: Optional Spark setting naming the folder that holds the lakes.
ROOT_SETTING = "spark.healthlake.root"
#: Partitions, such as states, whose files a task keeps open at a time.
_OPEN_FILES = 64


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.healthlake.root`` if set, else
    the cluster's checkpoint dir, else the SQL warehouse dir."""
    explicit = spark.conf.get(ROOT_SETTING, None)
    if explicit:
        return explicit.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def _source_tag(source_dir: str) -> str:
    """A short stable tag for a source folder, so lakes of different sources never mix.

    A local path is made absolute first; a URI (``hdfs://``, ``s3a://`` ...)
    is taken as written.
    """
    location = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(location.encode()).hexdigest()[:10]


def run_stamp() -> str:
    """A per-run folder name, ``%Y_%m_%d_%H_%M_%S`` in UTC."""
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y_%m_%d_%H_%M_%S")


def _balanced(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows grouped by the table's partition columns before a partitioned write.

    The rebalance hint hash-distributes rows by those columns and lets
    adaptive execution split an oversized partition (a large state) and merge
    small ones, so each writer task fills files of one partition value at a
    sensible size instead of every task writing a small file for every state.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_unsorted(spark: SparkSession) -> None:
    """Lets a task write into many partitions side by side.

    Otherwise each task sorts its rows by partition first, and a few well
    compressed files become more rows than fit in memory and are spilled.
    """
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES)


@dataclass
class Lake:
    spark: SparkSession
    root: str
    database: str

    @classmethod
    def for_source(
        cls,
        spark: SparkSession,
        source_dir: str,
        root: str | None = None,
        database: str | None = None,
    ) -> "Lake":
        """The lake built from the extracts in ``source_dir``.

        Without an explicit root or database name both derive from the
        source folder, so two extract sets never overwrite each other's tables.
        """
        tag = _source_tag(source_dir)
        lake = cls(
            spark,
            (root or f"{shared_root(spark)}/healthlake/{tag}").rstrip("/"),
            database or f"healthlake_{tag}",
        )
        lake.ensure_database()
        write_unsorted(spark)
        return lake

    # -- names -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def ensure_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    # -- sinks -------------------------------------------------------------
    def write_table(
        self,
        df: DataFrame,
        name: str,
        schema: T.StructType | None = None,
        partition_by: tuple[str, ...] = ("_STATE",),
        balance: bool = True,
        bucket_by: tuple[int, str] | None = None,
    ) -> None:
        """Create or replace a table with the rows of ``df``.

        With ``schema`` the rows are first conformed to it (``DataFrame.to``
        only allows safe casts, so a stray double cannot be truncated into an
        integer column).  A rerun replaces the table; it never appends.
        ``balance`` groups rows by partition before writing; leave it off when
        each task already holds rows of one partition.  A table with
        ``bucket_by``, a number of buckets and a column, can be grouped by that
        column, and others, without a shuffle; ``df`` is best repartitioned alike.
        """
        if schema is not None:
            df = df.to(schema)
        writer = (_balanced(df, partition_by) if balance else df).write.mode("overwrite").format("parquet")
        writer = writer.option("path", self.path(name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(*bucket_by).option("compression", "zstd")
        writer.saveAsTable(f"{self.database}.{name}")

    def replace_partitions(
        self, df: DataFrame, name: str, schema: T.StructType, values: Iterable[int], column: str = "_STATE",
    ) -> None:
        """Replace the partitions ``column = value`` of a table with the rows of ``df``.

        Only the named partitions change, also when the table was written by an
        earlier session, and a value without rows ends up with an empty one.
        A stopped run can be repeated: it converges to the same table.
        """
        self.attach(name, schema, (column,))
        df = df.to(schema)
        data = ", ".join(f"`{c}`" for c in schema.names if c != column)
        for value in values:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION (`{column}` = {int(value)}) ({data}) "
                f"SELECT {data} FROM {{rows}} WHERE `{column}` = {int(value)}",
                rows=df,
            )

    def replace_load(self, df: DataFrame, name: str, column: str, value: int) -> None:
        """Replace the rows of an existing table where ``column = value`` with those of ``df``.

        The table is partitioned by ``column`` and then by ``_STATE``; ``df`` has
        all columns but ``column`` and is read from a table partitioned by
        ``_STATE``, so its rows are written where they are read.
        """
        data = ", ".join(f"`{c}`" for c in [*[c for c in df.columns if c != "_STATE"], "_STATE"])
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION (`{column}` = {int(value)}, `_STATE`) ({data}) SELECT {data} FROM {{rows}}",
            rows=df,
        )

    def holds(self, name: str) -> bool:
        """Whether a table is stored in this lake, by this session or an earlier one."""
        if self.exists(name):
            return True
        try:
            self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return False
        return True

    def attach(
        self, name: str, schema: T.StructType | None = None, partition_by: tuple[str, ...] = ("_STATE",), bucket_by: tuple[int, str] | None = None,
    ) -> None:
        """Register a table written by an earlier session from its folder.

        The catalog may live only as long as a session, while the files stay
        in the lake; this makes them a table again (partitions recovered).
        Without ``schema`` the columns come from the files and the partition
        columns from the folder names, as whole 64-bit codes.  With it, a
        table that isn't there yet starts out empty.
        """
        if self.exists(name):
            return
        if schema is None:
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION '{self.path(name)}'")
            partition_by = tuple(c.name for c in self.spark.catalog.listColumns(f"{self.database}.{name}") if c.isPartition)
            if not partition_by:
                return
            found = self.spark.table(f"{self.database}.{name}").schema
            schema = T.StructType([T.StructField(f.name, T.LongType() if f.name in partition_by else f.dataType) for f in found])
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        partitions = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) " if partition_by else ""
        buckets = f"CLUSTERED BY (`{bucket_by[1]}`) INTO {bucket_by[0]} BUCKETS " if bucket_by else ""
        options = "OPTIONS (compression 'zstd') " if bucket_by else ""
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns}) USING parquet {options}{partitions}{buckets}LOCATION '{self.path(name)}'")
        if partition_by and self._has_folder(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    def _has_folder(self, name: str) -> bool:
        try:
            self.spark.read.schema("_any string").parquet(self.path(name))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def drop(self, name: str) -> None:
        """Remove a table or view from the catalog.  Lake tables are external,
        so their files stay where they are."""
        kind = "VIEW" if self.is_view(name) else "TABLE"
        self.spark.sql(f"DROP {kind} IF EXISTS {self.qualified(name)}")

    def is_view(self, name: str) -> bool:
        return any(t.name == name and t.tableType == "VIEW"
                   for t in self.spark.catalog.listTables(self.database))

    def read_table(self, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
        """A stored table; partition columns return to their declared position."""
        self.attach(name)
        df = self.spark.table(f"{self.database}.{name}")
        return df.select(*columns) if columns else df

    def read_entity(self, name: str, entity: S.Entity) -> DataFrame:
        self.attach(name, entity.schema())
        return self.read_table(name, entity.columns)

    def publish_view(self, name: str, sql: str) -> DataFrame:
        """Create or replace a stored view; ``{db}`` in ``sql`` names this lake's database."""
        body = sql.format(db=f"`{self.database}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {body}")
        return self.spark.table(f"{self.database}.{name}")

    def start_run(self) -> str:
        """Claim a new audit folder, named by the current second (see :func:`run_stamp`).

        A run that finds its second taken waits for the next one, so no run
        writes into another's folder.
        """
        while True:
            run_id = run_stamp()
            try:
                self.spark.sql("SELECT current_timestamp() AS STARTED").write.json(f"{self.root}/audit/{run_id}/run")
                return run_id
            except AnalysisException as e:
                if e.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                time.sleep(0.2)

    def dump_rows(self, df: DataFrame, name: str, run_id: str | None = None, compression: str = "none") -> str:
        """Write rows as JSON text lines with every null shown, for audit.

        Each run writes under its own ``run_id`` folder: by default the
        ``latest`` folder, which a rerun replaces, or a folder of its own that
        :meth:`start_run` gives.  Text takes many times the room of a table, so
        dumps of whole tables are best compressed (``gzip``).
        """
        out = f"{self.root}/audit/{run_id or 'latest'}/{name}"
        df.write.mode("overwrite").option("ignoreNullFields", False).option("compression", compression).json(out)
        return out
