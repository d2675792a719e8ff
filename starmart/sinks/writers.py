"""Writers: CSV folders, all-or-nothing publishing, typed warehouse tables
and clustered layouts.

Plain Parquet folders cannot be overwritten while they are read and are not
replaced atomically, so publishing writes every table of a run to a fresh
version folder and only then switches a small pointer file per table. A
failed run leaves the previous pointers, and therefore the previous tables,
in place. Superseded version folders are left for a retention job.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# CSV settings that round-trip text exactly: RFC 4180 quoting with doubled
# quotes, no trimming, quoted empty strings kept apart from nulls, and
# timestamps with microseconds and offset.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

READ_CSV_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}
READ_CSV_OPTIONS.pop("emptyValue")


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV part files with a header, replacing the folder's content."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


# The CSV parser reports an unquoted empty field as null; a quoted empty field
# ("") is read as this marker and turned back into the empty string, so null
# and empty text stay apart. A text value equal to the single NUL character is
# the one value that cannot be told from an empty one.
EMPTY_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema."""
    df = spark.read.schema(schema).options(**READ_CSV_OPTIONS).option("emptyValue", EMPTY_MARKER).csv(path)
    strings = {f.name: F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name))
               for f in schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns(strings) if strings else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file in one step: write a temporary file, then rename it over the target.

    A stop at any point leaves the old content or the new one.
    """
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(context.makeQualified(tmp), context.makeQualified(target), options)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(target)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def pointer_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}/_CURRENT"


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str, run_id: str,
            layouts: dict[str, tuple[str, Sequence[str]]] | None = None, appended: Sequence[str] = ()) -> dict[str, str]:
    """Write every table to a new version folder, then switch all of them at once.

    One pointer file under ``root`` names the current folder of every table, so readers see all tables of a run or none.

    ``layouts`` optionally maps a table to ``(cluster_key, sort_columns)``.
    Nothing is switched unless every write succeeded; a rerun of the same run
    id writes new versions and switches to them, so readers see exactly one
    copy of each table. Tables in ``appended`` keep their earlier folders and
    get the new one in addition.
    """
    written = write_version(tables, root, run_id, layouts)
    switch(spark, root, run_id, written, appended)
    return written


def write_version(tables: dict[str, DataFrame], root: str, run_id: str,
                  layouts: dict[str, tuple[str, Sequence[str]]] | None = None) -> dict[str, str]:
    """Write every table to a new version folder that no reader sees yet, and return the folders."""
    layouts = layouts or {}
    version = f"{run_id}-{uuid.uuid4().hex[:12]}"
    written = {}
    for name, df in tables.items():
        location = f"{root.rstrip('/')}/{name}/v={version}"
        if name in layouts:
            key, sort_cols = layouts[name]
            write_clustered(df, location, key, sort_cols)
        else:
            df.write.mode("errorifexists").parquet(location)
        written[name] = location
    return written


def switch(spark: SparkSession, root: str, run_id: str, written: dict[str, str], appended: Sequence[str] = ()) -> None:
    """Point readers at the folders of ``write_version``, all at once; those of ``appended`` tables come after the earlier ones."""
    tables_now = published(spark, root)
    for name, location in written.items():
        earlier = _folders(tables_now.get(name)) if name in appended else []
        tables_now[name] = {"location": location, "run_id": run_id} | ({"earlier": earlier} if earlier else {})
    _write_text(spark, f"{root.rstrip('/')}/_CURRENT", json.dumps(tables_now))


def _folders(entry: dict | None) -> list[str]:
    return [*entry.get("earlier", []), entry["location"]] if entry else []


def discard(spark: SparkSession, written: dict[str, str]) -> None:
    """Remove the folders that ``write_version`` made in this run and that will not be published."""
    for location in written.values():
        fs, path = _fs(spark, location)
        fs.delete(path, True)


def published(spark: SparkSession, root: str) -> dict[str, dict]:
    """Location and run id of every table published under ``root``."""
    return json.loads(_read_text(spark, f"{root.rstrip('/')}/_CURRENT") or "{}")


def current_location(spark: SparkSession, root: str, table: str) -> str | None:
    return published(spark, root).get(table, {}).get("location")


def current_folders(spark: SparkSession, root: str, table: str) -> list[str]:
    """All folders of a table, oldest first: more than one only after appending to it."""
    return _folders(published(spark, root).get(table))


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    folders = current_folders(spark, root, table)
    if not folders:
        raise FileNotFoundError(f"{table} has not been published under {root}")
    return spark.read.parquet(*folders)


def write_clustered(df: DataFrame, path: str, key: str, sort_cols: Sequence[str],
                    partitions: int | None = None) -> str:
    """Write with all rows of a key in one file, sorted within files.

    Hash partitioning on the key sends every row of a key to one task, and one
    task writes one file; rows are sorted within each task before writing.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartition(n, key)
        .sortWithinPartitions(*sort_cols)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", 0)
        .parquet(path)
    )
    return path


def create_table_if_absent(spark: SparkSession, name: str, ddl_columns: str, location: str) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table at a location."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING parquet LOCATION '{location}'")


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace a catalog table's rows, matching columns by position after selecting by name."""
    cols = df.sparkSession.table(name).columns
    df.select(*[F.col(c) for c in cols]).write.insertInto(name, overwrite=True)
