"""Writers and readers of stored tables (plain Parquet and CSV).

Stored trips are split into one folder per pickup month (``month=yyyy-MM``), so a
month can be replaced alone and readers prune months they do not need. Tables that
must be replaced atomically are written as numbered versions next to each other;
a version is complete once Spark has committed it (``_SUCCESS``), and readers use
the newest complete one, so a failed write never replaces good data.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.keys import packed_text, unpacked_text
from meterline.functions.temporal import month_text
from meterline.sources.schemas import STAGED_TRIP_SCHEMA
from meterline.sources.trips import align_by_name

MONTH_PARTITION = "month"

# Trip keys are random hex digits, which zstd halves and Spark's default codec doesn't.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to record finished steps)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def ensure_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite a folder that does not hold a table written by Spark
    (a committed ``_SUCCESS`` marker, part files or partition folders), so a
    mistyped path can never wipe unrelated data."""
    if not path_exists(spark, path):
        return
    children = list_children(spark, path)
    if not children:
        return
    ours = any(c == "_SUCCESS" or c.startswith(("part-", f"{MONTH_PARTITION}=", "v=")) for c in children)
    if not ours:
        raise ValueError(f"refusing to replace {path}: it does not hold a stored table")


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a marker file written by ``write_marker``."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def by_month(df: DataFrame) -> DataFrame:
    """Bring each month's rows together before a write split by month, so a month gets
    few files, of a size that follows the data: Spark splits large months over several
    tasks and lets small ones share one. Without this every task writes a file into
    every month."""
    return df.hint("rebalance", MONTH_PARTITION)


def input_stamp(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the names, sizes and modification times of all files below ``paths``:
    the same for the same files, another one once any of them is replaced."""
    files = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            continue
        found = fs.listFiles(p, True)
        while found.hasNext():
            f = found.next()
            files.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(files)).encode()).hexdigest()


def write_table(df: DataFrame, path: str) -> None:
    """Store a table, replacing the table stored at ``path`` (if any)."""
    ensure_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)


def write_trips(trips: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store staged trips split by pickup month. ``overwrite`` replaces the table,
    ``append`` adds files without touching stored ones, ``replace_months``
    overwrites only the months present in ``trips``."""
    cols = [c for c in trips.columns if c != MONTH_PARTITION]
    df = trips.select(*cols).withColumn(MONTH_PARTITION, month_text(F.col("pickup_datetime")))
    if mode != "append":
        ensure_replaceable(trips.sparkSession, path)
    if "trip_id" in cols:
        df = by_month(df.withColumn("trip_id", packed_text(F.col("trip_id")))).withColumn("trip_id", unpacked_text(F.col("trip_id")))
    else:
        df = by_month(df)
    w = df.write.partitionBy(MONTH_PARTITION).option("compression", COMPRESSION)
    if mode == "replace_months":
        w.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        w.mode(mode).parquet(path)


def read_trips(spark: SparkSession, path: str, schema: T.StructType = STAGED_TRIP_SCHEMA) -> DataFrame:
    """Read stored trips (any number of month folders) in ``schema``'s layout."""
    full = T.StructType(list(schema.fields) + [T.StructField(MONTH_PARTITION, T.StringType(), True)])
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    return align_by_name(df, schema)


def stored_months(spark: SparkSession, path: str) -> list[str]:
    """Months present in a month-partitioned trip table, read from its folder
    names (no data is scanned)."""
    names = list_children(spark, path)
    return sorted(n.split("=", 1)[1] for n in names if n.startswith(f"{MONTH_PARTITION}="))


def read_stored_mark(spark: SparkSession, path: str, column: str = "pickup_datetime"):
    """Latest stored pickup of a month-partitioned trip table, or None when empty.

    A stored trip's pickup lies in its partition's month, so only the newest
    month's folder is scanned (partition pruning), not the whole table."""
    months = stored_months(spark, path) if path_exists(spark, path) else []
    schema = T.StructType(
        [T.StructField(column, T.TimestampNTZType()), T.StructField(MONTH_PARTITION, T.StringType())]
    )
    for month in reversed(months):
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
        value = df.where(F.col(MONTH_PARTITION) == month).agg(F.max(column)).first()[0]
        if value is not None:
            return value
    return None


def next_version(spark: SparkSession, root: str) -> str:
    """Folder for the next version of a versioned table."""
    nums = [int(m.group(1)) for n in list_children(spark, root) if (m := re.fullmatch(r"v=(\d+)", n))]
    return os.path.join(root, f"v={max(nums, default=0) + 1:06d}")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest complete version folder of a versioned table, or None."""
    nums = sorted(
        (int(m.group(1)) for n in list_children(spark, root) if (m := re.fullmatch(r"v=(\d+)", n))), reverse=True
    )
    for n in nums:
        folder = os.path.join(root, f"v={n:06d}")
        if path_exists(spark, os.path.join(folder, "_SUCCESS")):
            return folder
    return None


def write_version(df: DataFrame, spark: SparkSession, root: str) -> str:
    """Write ``df`` as the next version of a versioned table and return its folder.
    Readers keep seeing the previous version until this one is committed."""
    folder = next_version(spark, root)
    df.write.mode("errorifexists").parquet(folder)
    return folder


def write_single_csv(df: DataFrame, path: str) -> None:
    """Store a small table as one UTF-8 CSV file with a header. Blanks at either
    end of a value are kept, NULL is written as an empty field and an empty
    string as ``""``, so a read back restores both."""
    ensure_replaceable(df.sparkSession, path)
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quoteAll", False)
        .csv(path)
    )


# Token the CSV reader treats as NULL. The parser hands it back for an unquoted
# empty field; a quoted empty field stays an empty string.
_CSV_NULL_TOKEN = "\u0000<null>\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by ``write_single_csv``: an empty unquoted field is NULL,
    ``""`` is an empty string."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", _CSV_NULL_TOKEN)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .csv(path)
    )
