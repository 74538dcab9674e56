"""The output directory for a job's tables, exports and report."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from addonkeys.runtime.files import list_dir, write_text
from addonkeys.runtime.scratch import new_scratch_path
from addonkeys.sinks.stored import StoredTable

log = logging.getLogger(__name__)


class JobOutput:
    """Writes under ``out_dir`` or, without one, under a new folder in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = out_dir or new_scratch_path(spark, "output")
        log.info("Writing to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write(
        self, df: DataFrame, name: str = "result", partition_by: list[str] | None = None
    ) -> DataFrame:
        """Write a new Parquet table and read it back."""
        df.write.parquet(self.path(name), partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read_in_order(self, schema: StructType, name: str = "result") -> DataFrame:
        """Read an unpartitioned table in the row order passed to :meth:`write`, without a sort.

        A directory scan would order the part files by size, so they are read separately and unioned.
        """
        table_dir = self.path(name)
        part_files = [
            part for part in list_dir(self.spark, table_dir) if part.startswith("part-")
        ]
        part_files.sort(key=lambda part: (int(part.split("-")[1]), len(part), part))
        return _union_in_order(
            [
                self.spark.read.schema(schema).parquet(f"{table_dir}/{part}")
                for part in part_files
            ]
        )

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Atomically replace a :class:`StoredTable`, which may have concurrent readers, and read it back."""
        table = StoredTable(self.spark, self.path(name), df.schema)
        table.replace(df)
        return table.read()

    def report(self, **metrics: int | float | None) -> None:
        """Log the job's metrics and write them to ``report.json``."""
        text = json.dumps(metrics)
        log.info("Report: %s", text)
        write_text(self.spark, self.path("report.json"), text + "\n")


def _union_in_order(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames in order. A balanced tree of unions keeps planning fast with hundreds of inputs."""
    middle = len(dfs) // 2
    return (
        _union_in_order(dfs[:middle]).union(_union_in_order(dfs[middle:]))
        if middle
        else dfs[0]
    )
