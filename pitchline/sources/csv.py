"""Header CSV exchange, bound by column name.

Files follow the common spreadsheet dialect: a header line, fields quoted with
``"`` and quotes doubled inside them, an empty field for null.  Reading binds
columns by their header name, so files with reordered or extra columns load
correctly; declared columns are parsed to their type and a value that does not
parse stops the job with an error naming the column, instead of turning into
a silent null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

#: A date, alone or with a time of day.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"

_DIALECT = {"header": "true", "quote": '"', "escape": '"'}
# Null is written as an unquoted empty field and an empty string as a quoted
# one ("").  On reading, a NUL token stands for null so that Spark leaves the
# quoted empty field as "" while an unquoted empty field still reads as null.
_WRITE_NULL, _WRITE_EMPTY = "", '""'
_READ_NULL, _READ_EMPTY = "\u0000", ""


def write_csv(df: DataFrame, path: str, folders: tuple[str, ...] = ()) -> None:
    """Write ``df`` as header CSV, replacing earlier output.  Timestamps keep
    microseconds; white space around values is preserved.  Columns named in
    ``folders`` split the output into one folder per value."""
    (df.write.mode("overwrite").partitionBy(*folders).options(**_DIALECT)
       .option("nullValue", _WRITE_NULL).option("emptyValue", _WRITE_EMPTY)
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
       .csv(path))


def _parse(text: Column, name: str, kind) -> Column:
    if isinstance(kind, StringType):
        return text.alias(name)
    if isinstance(kind, TimestampNTZType):
        parsed = F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    elif isinstance(kind, (LongType, IntegerType)):
        # Whole numbers written with a zero fraction ("101.0", as tools that
        # store integers with gaps as floats write them) are accepted.
        exact = text.try_cast("decimal(38,9)")
        whole = F.when(exact == F.floor(exact), exact.try_cast(kind))
        # A cast that fails costs far more than one that does not, and with a point it always fails.
        parsed = F.coalesce(F.when(~text.contains("."), text.try_cast(kind)), whole)
    else:
        parsed = text.try_cast(kind)
    msg = F.concat(F.lit(f"column {name}: cannot parse value '"), text, F.lit(f"' as {kind.simpleString()}"))
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(msg))).alias(name)


#: Texts that spreadsheet and data-frame tools write, and read, as a missing value.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
               "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, multiline: bool = True,
             timestamp_columns: tuple[str, ...] = (), null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read header CSV with ``schema``, matching columns by header name.

    Declared columns come first in schema order, undeclared ones follow as
    text.  ``null_tokens`` lists text values to read as null (none by default,
    so text is kept exactly).  ``multiline`` allows quoted line breaks; it reads each file in one
    task, so large deliveries should arrive as many files.
    """
    reader = (spark.read.options(**_DIALECT)
              .option("nullValue", _READ_NULL).option("emptyValue", _READ_EMPTY)
              .option("multiLine", str(multiline).lower()).option("mode", "FAILFAST"))
    if schema is None:
        # No declared schema: types are inferred (one extra pass over the
        # files), and named columns are parsed as timestamps.
        inferred = reader.option("inferSchema", "true").csv(path).schema
        text = StructType([StructField(f.name, StringType()) if f.name in timestamp_columns else f for f in inferred])
        df = reader.schema(text).csv(path)
        return df.select(*[_parse(F.col(c), c, TimestampNTZType()) if c in timestamp_columns else F.col(c)
                           for c in df.columns])
    raw = reader.option("inferSchema", "false").csv(path)
    if null_tokens:
        # Files written by tools that spell missing values as text (``NA``,
        # ``NULL`` ...) are normalised before parsing; see ``NULL_TOKENS``.
        raw = raw.select(*[F.when(F.col(c).isin(list(null_tokens)), F.lit(None)).otherwise(F.col(c)).alias(c)
                           for c in raw.columns])
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: header lacks declared columns {missing}")
    declared = [_parse(F.col(f.name), f.name, f.dataType) for f in schema.fields]
    extra = [F.col(c) for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*declared, *extra)


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row ``same_rows``: true when ``a`` and ``b`` hold the same multiset of rows.

    Equal rows are counted on both sides in one pass.  Long texts are compared
    by a SHA-256 digest, so they are not shuffled."""
    texts = [f.name for f in a.schema.fields if isinstance(f.dataType, StringType)]
    others = [c for c in a.columns if c not in texts]
    # Lengths keep the texts apart, and null apart from any text.
    marked = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in texts]

    def rows(df: DataFrame, side: int) -> DataFrame:
        joined = df.select(*others, F.concat(F.lit(""), *marked).alias("_texts"), F.lit(side).alias("_side"))
        digest = F.concat(F.lit("#"), F.sha2("_texts", 256))
        return joined.withColumn("_texts", F.when(F.octet_length("_texts") > 64, digest).otherwise(F.col("_texts")))

    diff = rows(a, 1).union(rows(b, -1)).groupBy(*others, "_texts").agg(F.sum("_side").alias("_side")).where("_side != 0")
    return diff.agg((F.count(F.lit(1)) == 0).alias("same_rows"))
