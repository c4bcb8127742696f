"""A keyed table that streams upsert into, one delta folder per micro-batch.

Each micro-batch writes only its own rows, to ``<root>/batch=<id>``, with
overwrite: when Structured Streaming replays a batch after a failure it
replays the same input under the same id, so the rewrite is idempotent.
Readers merge the deltas, keeping for every key the row of the latest batch
(merge on read).  Writing never touches earlier deltas, so the cost of a
batch is proportional to the batch, not to the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tradescope.sources.dataset import path_exists

BATCH = "batch"


class DeltaStore:
    """Upserts by key into delta folders; `read` returns the merged table."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH}={batch_id:012d}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows (replacing that batch's earlier attempt, if any)."""
        rows.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def deltas(self, schema: StructType) -> DataFrame:
        """All delta rows with their batch number (an empty frame before the first batch)."""
        with_batch = StructType([*schema.fields, StructField(BATCH, LongType())])
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], with_batch)
        return self.spark.read.schema(with_batch).parquet(self.root)

    def read(self, schema: StructType) -> DataFrame:
        """The merged table: per key, the row written by the latest batch.

        Rows move to their place first and are sorted once there, by the last
        key first: it tells most rows apart.
        """
        keys = self.keys[::-1]
        rows = self.deltas(schema).repartition(*keys)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*schema.fieldNames())
