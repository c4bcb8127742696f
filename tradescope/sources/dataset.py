"""Compiled datasets on storage: write, load, export as CSV, describe and query with SQL."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType

# Tables a dataset must hold to count as compiled.
REQUIRED_TABLES = ("tournaments", "worlds", "agents", "agent_stats", "product_stats", "world_stats")

# Spark's setting to remove a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

COUNT_SCHEMA = StructType([StructField("table", StringType(), False), StructField("rows", LongType(), False)])


def configured_folder(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, or a sub-folder of the warehouse if that is unset.

    Both are folders that the whole cluster sees.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The shared work folder; jobs that write use a fresh sub-folder of it."""
    return configured_folder(spark)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the shared work folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Remove a folder this process has just written and nothing reads any more."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end in this block leave no shuffle files behind.

    Spark otherwise keeps them until the driver's memory is next cleaned. With
    large inputs, the shuffles of many steps would pile up until then.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, folder: str) -> DataFrame:
    """The table, written to a new folder and read back from there."""
    with shuffles_removed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_parallel(work: Mapping[str, Callable[[], object]], parallelism: int) -> dict[str, object]:
    """Run independent Spark jobs from several driver threads; the scheduler interleaves them."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(fn) for name, fn in work.items()}
        return {name: f.result() for name, f in futures.items()}


def write_dataset(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    destination: str,
    partition_by: str | None = "tournament",
    parallelism: int = 4,
) -> list[tuple[str, int]]:
    """Write one Parquet table per name under `destination`; refuse if it exists.

    Tables with a tournament column are partitioned by it, so a reader
    selecting tournaments prunes files.  Rows are gathered by tournament first,
    or else every task would write a file for every tournament; a tournament
    with many rows still spreads over several tasks.  A table without rows is
    not kept.
    Up to `parallelism` tables are written at once.  Returns (table, rows) for
    every table kept, in the given order, counted from the written files.
    """
    if path_exists(spark, destination):
        raise FileExistsError(f"{destination} already exists; compiled datasets are never overwritten")

    def write(name: str, df: DataFrame) -> int:
        path = f"{destination}/{name}"
        if partition_by and partition_by in df.columns:
            gathered = df.hint("rebalance", partition_by)
            gathered.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        rows = spark.read.schema(df.schema).parquet(path).count()
        if rows == 0:
            remove_own_output(spark, path)
        return rows

    counts = in_parallel({name: (lambda n=name, d=df: write(n, d)) for name, df in tables.items()}, parallelism)
    return [(name, counts[name]) for name in tables if counts[name] > 0]


def load_dataset(spark: SparkSession, source: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """The compiled tables found under `source`; the required ones must be present."""
    tables = {}
    for name in names:
        path = f"{source}/{name}"
        if path_exists(spark, path):
            found = spark.read.parquet(path).schema
            # Folder names are text: a tournament called 007 must not become the number 7.
            fields = [StructField(f.name, StringType()) if f.name == "tournament" else f for f in found]
            tables[name] = spark.read.schema(StructType(fields)).parquet(path)
    missing = [t for t in REQUIRED_TABLES if t not in tables]
    if missing:
        raise FileNotFoundError(f"{source} is not a compiled dataset; missing tables {missing}")
    return tables


def flat_for_csv(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, maps, structs) rendered as JSON text, others unchanged."""
    cols = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            col = F.to_json(col).alias(field.name)
        cols.append(col)
    return df.select(*cols)


def export_csv_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], destination: str, parallelism: int = 4
) -> DataFrame:
    """Write each table as a CSV folder with a header, nested columns as JSON text.

    Returns (table, path, rows), counted from the written files.
    """
    if path_exists(spark, destination):
        raise FileExistsError(f"{destination} already exists")

    def write(name: str, df: DataFrame) -> tuple[str, str, int]:
        path = f"{destination}/{name}"
        flat_for_csv(df).write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
        return name, path, spark.read.option("header", True).csv(path).count()

    done = in_parallel({name: (lambda n=name, d=df: write(n, d)) for name, df in tables.items()}, parallelism)
    schema = "table string, path string, rows bigint"
    return spark.createDataFrame([done[name] for name in tables], schema)


def describe_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, column names and column types of each table, one row per column.

    The counts of all tables come from one union of per-table aggregates.
    Columns: table, rows, position, column, type.
    """
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    columns = [
        (name, i, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    layout = spark.createDataFrame(columns, "table string, position int, column string, type string")
    return layout.join(F.broadcast(counts), "table").select("table", "rows", "position", "column", "type")


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_explore(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Run ad-hoc SQL over the tables registered as views."""
    register_views(tables)
    return spark.sql(query)


def union_datasets(datasets: list[Mapping[str, DataFrame]]) -> dict[str, DataFrame]:
    """Bag union of several compiled datasets, table by table, aligned by column name.

    A column missing from one dataset is null in its rows, so datasets
    compiled from logs of different ages combine.
    """
    names: list[str] = []
    for ds in datasets:
        names += [n for n in ds if n not in names]
    out = {}
    for name in names:
        parts = [ds[name] for ds in datasets if name in ds]
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p, allowMissingColumns=True)
        out[name] = merged
    return out
