"""Table sinks: Parquet tables written under a folder and read back.

Writing a job's result and reading it back also cuts the lineage, so a lost
executor later only recomputes from the written files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: Sequence[str] = (), drop: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and return the written table (without helper columns)."""
    write_table(df, path, partition_by)
    out = spark.read.schema(df.schema).parquet(path)
    cols = [c for c in df.columns if c not in set(drop)]
    return out.select(*cols)
