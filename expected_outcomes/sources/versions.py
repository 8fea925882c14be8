"""Tables that are changed by key, survive crashes, and cost what a change holds.

A table is a folder of parquet folders that never change once written, and a
numbered list of versions that say which of them count:

* `base-*`: all rows as they stood at one time.
* `change-*`: the keys one change touched, with their new rows, if any.
* `_versions/<number>`: schema, key and folders of that version, as JSON.

A change writes its own rows only and then adds a version by renaming one small
file. A writer that dies before that leaves the last version as it was, so the
change can simply be made again. Frames read earlier keep their version. Once
the changes hold a quarter of the base's bytes, they are folded into a new base,
so each row is rewritten a few times at most while the table grows. Folders of
older versions stay until whoever runs the table deletes them.

There must be one writer at a time; a second one fails instead of losing rows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Changes are folded into a new base when they hold this share of its bytes.
FOLDED_SHARE = 0.25
_CHANGE, _REMOVED = "_change", "_removed"


def _files(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as that system takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def latest_version(spark: SparkSession, path: str) -> dict | None:
    """What makes up the table's latest version; None if there is none yet."""
    fs, folder = _files(spark, f"{path}/_versions")
    if not fs.exists(folder):
        return None
    numbers = [int(f.getPath().getName()) for f in fs.listStatus(folder) if f.getPath().getName().isdigit()]
    if not numbers:
        return None
    stream = fs.open(_files(spark, f"{path}/_versions/{max(numbers):012d}")[1])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text) | {"number": max(numbers)}


def _add_version(spark: SparkSession, path: str, version: dict) -> None:
    """Make a version the latest one, all at once."""
    fs, made = _files(spark, f"{path}/_versions/.{uuid.uuid4().hex}")
    stream = fs.create(made, False)
    stream.write(bytearray(json.dumps(version).encode()))
    stream.close()
    target = _files(spark, f"{path}/_versions/{version['number']:012d}")[1]
    if fs.exists(target) or not fs.rename(made, target):
        raise RuntimeError(f"another writer has changed {path}")


def _size(spark: SparkSession, path: str, folders: list[str]) -> int:
    return sum(fs.getContentSummary(folder).getLength() for fs, folder in (_files(spark, f"{path}/{f}") for f in folders))


def replace_rows(df: DataFrame, path: str, key: list[str], partition_by: tuple[str, ...] = ()) -> None:
    """Make `df` the whole content of the table, which need not exist yet."""
    spark = df.sparkSession
    before = latest_version(spark, path)
    base = f"base-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/{base}")
    _add_version(spark, path, {"number": before["number"] + 1 if before else 0, "schema": df.schema.jsonValue(), "key": key,
                               "partition_by": list(partition_by), "base": base, "changes": []})


def read_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's latest version; None if nothing has been written there."""
    version = latest_version(spark, path)
    return None if version is None else _read(spark, path, version)


def _read(spark: SparkSession, path: str, version: dict) -> DataFrame:
    schema, key = T.StructType.fromJson(version["schema"]), version["key"]
    rows = spark.read.schema(schema).parquet(f"{path}/{version['base']}").select(*schema.names)
    if not version["changes"]:
        return rows
    logged = T.StructType([*schema, T.StructField(_CHANGE, T.LongType()), T.StructField(_REMOVED, T.BooleanType())])
    changes = spark.read.schema(logged).parquet(*(f"{path}/{c}" for c in version["changes"]))
    # A key's last change holds all rows it has now.
    last = F.rank().over(Window.partitionBy(*key).orderBy(F.desc(_CHANGE)))
    current = changes.withColumn("_place", last).where(f"_place = 1 and not {_REMOVED}")
    kept = rows.join(changes.select(*key), on=key, how="left_anti")
    return kept.select(*schema.names).unionByName(current.select(*schema.names))


def change_rows(spark: SparkSession, path: str, changed: DataFrame, removed: DataFrame | None = None) -> None:
    """Replace all rows of the keys in `changed` by those given, and delete the
    rows of the other keys in `removed`. Making the same change again alters nothing.

    Keys must not be null. `changed` has the table's columns, `removed` at least its key.
    """
    version = latest_version(spark, path)
    schema = T.StructType.fromJson(version["schema"])
    number, folder = version["number"] + 1, f"change-{uuid.uuid4().hex}"
    rows = changed.select(*(F.col(f.name).cast(f.dataType) for f in schema), F.lit(False).alias(_REMOVED))
    if removed is not None:
        gone = removed.select(*version["key"]).distinct().withColumn(_REMOVED, F.lit(True))
        rows = rows.unionByName(gone, allowMissingColumns=True)
    rows.withColumn(_CHANGE, F.lit(number).cast("long")).write.parquet(f"{path}/{folder}")
    version |= {"number": number, "changes": [*version["changes"], folder]}
    _add_version(spark, path, version)
    if _size(spark, path, version["changes"]) >= FOLDED_SHARE * _size(spark, path, [version["base"]]):
        replace_rows(_read(spark, path, version), path, version["key"], tuple(version["partition_by"]))
