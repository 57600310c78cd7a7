"""Raw tables as the loader receives them.

Each raw table is one Parquet dataset ``<root>/<name>.parquet``.  Declared
columns are cast to their declared type by name; other columns are kept in
their file position.  A declared column that is absent is an error, because
every analysis depends on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchline.schemas import RAW_SCHEMAS


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Cast declared columns by name, keep undeclared ones, fail on a missing one."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: declared columns missing from input: {missing}")
    declared = {f.name: f.dataType for f in schema.fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = [
        F.col(c).cast(declared[c]).alias(c)
        if c in declared and actual[c] != declared[c]
        else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema."""
    df = spark.read.parquet(raw_path(root, name))
    return conform(df, RAW_SCHEMAS[name], name)


def raw_files(spark: SparkSession, root: str, name: str) -> list[tuple[str, int]]:
    """The files of a raw table in order of their paths, with their row counts."""
    path = F.col("_metadata.file_path").alias("path")
    return sorted((r.path, r["count"]) for r in spark.read.parquet(raw_path(root, name)).groupBy(path).count().collect())


def read_raw_range(spark: SparkSession, root: str, name: str, files: list[tuple[str, int]], first: int, last: int) -> DataFrame:
    """Rows ``first..last-1`` of a raw table whose ``files`` follow one another.
    Only files that hold some of them are read."""
    table, whole, parts, start = spark.read.parquet(raw_path(root, name)), [], [], 0
    for path, rows in files:
        if first <= start and start + rows <= last:
            whole.append(path)
        elif start < last and first < start + rows:
            at = F.col("_metadata.row_index")
            parts.append(spark.read.schema(table.schema).parquet(path).where((at >= first - start) & (at < last - start)))
        start += rows
    if whole:
        parts.append(spark.read.schema(table.schema).parquet(*whole))
    return conform(reduce(DataFrame.unionByName, parts or [table.limit(0)]), RAW_SCHEMAS[name], name)
