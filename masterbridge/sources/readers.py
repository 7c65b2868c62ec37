"""Readers for raw sources, feed extracts and the editable crosswalk seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.functions.casts import strict_cast
from masterbridge.sources.schemas import (
    CLASS_CROSSWALK_TYPES,
    RAW_SCHEMAS,
    STRATEGY_CROSSWALK_TYPES,
    all_strings,
)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


# A scan is spread only when its input is at most this large, so the extra
# round-robin shuffle stays cheap; large inputs are wide enough already.
SPREAD_MAX_BYTES = 1 << 30


def _input_bytes(df: DataFrame, max_files: int) -> int | None:
    """Total size of the scan's input files, or None when there are more than
    `max_files` of them (then the scan is wide anyway)."""
    files = df.inputFiles()
    if len(files) > max_files:
        return None
    sc = df.sparkSession.sparkContext
    jvm, conf = sc._jvm, sc._jsc.hadoopConfiguration()
    total = 0
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread a scan of a small input that yields a handful of partitions
    (say one file written as one row group) over every core, so per-row
    cleaning is not confined to one task. Any scan with a quarter as many
    partitions as cores, or more than SPREAD_MAX_BYTES of input, is left
    alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 4 > cores:
        return df
    size = _input_bytes(df, max_files=cores)
    if size is None or size > SPREAD_MAX_BYTES:
        return df
    return df.repartition(cores)


def read_as_delivered(spark: SparkSession, name: str, location: str) -> DataFrame:
    """One raw table with the columns it came with, for checks of its schema."""
    return spark.read.parquet(table_path(location, name))


def table_state(spark: SparkSession, location: str, name: str) -> tuple:
    """What tells one state of a table from another: its files' number, total
    size and latest change. Empty if there is no such table."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path(location, name))
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return ()
    files = fs.listFiles(path, True)
    count, size, latest = 0, 0, 0
    while files.hasNext():
        status = files.next()
        count, size, latest = count + 1, size + status.getLen(), max(latest, status.getModificationTime())
    return count, size, latest


# Editable mapping seeds: a few dozen rows that do not grow with the feed.
FIXED_SIZE_TABLES = {"class_crosswalk", "strategy_crosswalk", "class_crosswalk_edited", "strategy_crosswalk_edited"}


def read_source(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Scan one raw table with its declared schema.

    With a location, the table is the Parquet data at `<location>/<name>.parquet`;
    without one, it is the catalog table `name`. Only the columns a query uses
    are read, and filters reach the scan.
    """
    schema = RAW_SCHEMAS[name]
    if location is not None:
        delivered = {c.lower() for c in read_as_delivered(spark, name, location).columns}
        if missing := [c for c in schema.fieldNames() if c.lower() not in delivered]:
            raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
    grows = name not in FIXED_SIZE_TABLES
    if location is None:
        df = spark.table(name)
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    else:
        df = spark.read.schema(schema).parquet(table_path(location, name))
    return spread_narrow_scan(df) if grows else df


# Text that never occurs in an extract: an empty unquoted field then reads as
# NULL while a quoted empty field stays ''.
NULL_SENTINEL = "\u0000"


def read_csv_feed(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read raw feed extracts: header line, CRLF or LF line ends, quoted fields.

    Every column is a nullable string named as in the header; no type is
    inferred, so leading zeros and exponent-like identifiers stay as text. An
    empty unquoted field is NULL and a quoted empty field is ''. Fields may
    span lines, so each file is parsed whole (many files parallelise).
    """
    if columns is None:
        columns = spark.read.option("header", True).csv(path).columns
    return (
        spark.read.schema(all_strings(columns))
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_extract_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """One raw table read from CSV extracts in `<location>/<name>` (a file or a
    folder of files), with the declared all-string schema of that table."""
    schema = RAW_SCHEMAS[name]
    df = read_csv_feed(spark, f"{location.rstrip('/')}/{name}", schema.fieldNames())
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def apply_declared_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Apply a declared schema to text columns: text passes unchanged, typed
    columns are cast strictly (a malformed value fails the load)."""
    cols = []
    for name, type_name in types.items():
        if type_name == "string":
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(strict_cast(F.col(name), type_name, f"{name} {type_name}").alias(name))
    return df.select(cols)


def load_crosswalk(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Load an editable mapping with its declared types. Keys are kept exactly
    as edited (no trimming or case change), repeats are kept."""
    return apply_declared_types(df, types)


def load_class_crosswalk(spark: SparkSession, location: str, read=None, name: str = "class_crosswalk") -> DataFrame:
    """The class crosswalk seed with declared column types."""
    return load_crosswalk((read or read_source)(spark, name, location), CLASS_CROSSWALK_TYPES)


def load_strategy_crosswalk(spark: SparkSession, location: str, read=None, name: str = "strategy_crosswalk") -> DataFrame:
    """The strategy crosswalk seed with declared column types."""
    return load_crosswalk((read or read_source)(spark, name, location), STRATEGY_CROSSWALK_TYPES)


def read_crosswalk_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Load a crosswalk kept as an editable CSV file with a header."""
    raw = read_csv_feed(spark, path, list(types))
    return load_crosswalk(raw, types)
