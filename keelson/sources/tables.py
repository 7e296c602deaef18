"""Readers for the Parquet tables the jobs consume, small files of known rows, and a size-checked broadcast join."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Largest number of rows a join side may have before it is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections applied later reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.table([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(fields)], schema=fields)


def known_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows that are known here, such as one batch's positions, as a DataFrame.

    They become part of the plan, so reading them needs no task that starts a Python worker.
    """
    return spark.createDataFrame(_arrow_table(rows, schema), schema)


def append_known_rows(spark: SparkSession, rows: list[tuple], schema: str, folder: str) -> None:
    """Add a few rows that are known here to a Parquet folder, as a single file that appears whole.

    The file is written here and not by a Spark job, which would take ten times as long for so few rows.
    It goes through Hadoop's file system, so the folder may be on any storage that Spark can write to.
    """
    content = pa.BufferOutputStream()
    pq.write_table(_arrow_table(rows, schema), content)
    hadoop, name = spark.sparkContext._jvm.org.apache.hadoop.fs, uuid.uuid4().hex
    # Readers skip files whose names start with an underscore.
    part, file = hadoop.Path(f"{folder}/_{name}"), hadoop.Path(f"{folder}/part-{name}.parquet")
    files = part.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(part, False)
    try:
        out.write(content.getvalue().to_pybytes())
    finally:
        out.close()
    if not files.rename(part, file):
        raise OSError(f"could not publish {file.toString()}")


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Only ``max_rows + 1`` rows are ever counted, so the check stays cheap for large inputs.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only after its row count is checked.

    Beyond the limit the join falls back to a shuffle join planned by Spark (with adaptive
    skew handling), so a side that grows with the data never overwhelms the tasks.
    """
    if fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)
