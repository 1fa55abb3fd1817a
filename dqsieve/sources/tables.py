"""Reading the run's tables.

Tables are read as DataFrames: Parquet folders or files, catalog tables, or a
JDBC source read in parallel slices.  The staging table has a declared schema
that is checked before a run, since checks are SQL written against its column
names and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the staging table under test.
SOURCE_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("quantity_text", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

# Tables a run reads besides the source: rules, checks and reference tables.
REFERENCE_TABLES = ("dq_accounts", "dq_countries")


def is_path(name: str) -> bool:
    """Whether a table name is a storage path rather than a catalog name."""
    return "/" in name or ":" in name


def read_table(spark: SparkSession, name: str, fmt: str = "parquet") -> DataFrame:
    """A catalog table, or a stored table at a path in ``fmt``."""
    if is_path(name):
        return spark.read.format(fmt).load(name)
    return spark.table(name)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``name.parquet`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def register_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """Read tables from ``folder`` and register each as a temp view of its name.

    Check templates refer to reference tables by name (``ref_table``), so
    they must be resolvable in the session catalog.
    """
    frames = {}
    for name in names:
        df = read_named(spark, folder, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


class SourceSchemaError(ValueError):
    """The staging table does not have the declared schema or has no rows."""


def check_source_schema(df: DataFrame, schema: T.StructType = SOURCE_SCHEMA,
                        key: str = "record_id") -> DataFrame:
    """Confirm ``df`` has the declared columns, in order, with their types."""
    if key not in df.columns:
        raise SourceSchemaError(f"source has no {key} column")
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    wanted = [(f.name, f.dataType) for f in schema.fields]
    if actual != wanted:
        diffs = []
        have = dict(actual)
        for name, dtype in wanted:
            if name not in have:
                diffs.append(f"missing {name}")
            elif have[name] != dtype:
                diffs.append(f"{name} is {have[name].simpleString()}, declared {dtype.simpleString()}")
        extra = [n for n, _ in actual if n not in dict(wanted)]
        diffs += [f"unexpected {n}" for n in extra]
        if not diffs:
            diffs.append("columns are out of the declared order")
        raise SourceSchemaError("source schema differs: " + "; ".join(diffs))
    return df


def load_staging_source(spark: SparkSession, path: str, schema: T.StructType = SOURCE_SCHEMA,
                        fmt: str = "parquet") -> DataFrame:
    """Read the staging table, check its schema and that it has rows."""
    df = read_table(spark, path, fmt)
    check_source_schema(df, schema)
    if df.isEmpty():
        raise SourceSchemaError("source has no rows")
    return df


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a warehouse table in ``num_partitions`` parallel slices.

    Slices split the range of a numeric column; the first slice also takes
    NULLs and values below the range and the last values above it, so every
    stored row is read exactly once whatever the bounds.
    """
    return spark.read.jdbc(
        url=url, table=table, column=partition_column,
        lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=dict(properties or {}))


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Least and greatest value of ``column``, computed by the database.

    The column is quoted as Spark's JDBC writer creates it (case kept).
    """
    quoted = '"' + column.replace('"', '""') + '"'
    query = f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url=url, table=query, properties=dict(properties or {})).first()
    lo = 0 if row is None or row[0] is None else int(row[0])
    hi = lo if row is None or row[1] is None else int(row[1])
    return lo, hi


# Reference SQL (DuckDB dialect): the staging table exactly as stored.
LOAD_STAGING_SOURCE_SQL = "SELECT * FROM dq_source"
