"""Tables that change by whole parts, so that a run which is cut off changes nothing.

A table is a folder of written parts and a manifest.  New parts go to a folder of
their own; then one small file with the list of all current parts is added to the
manifest.  That last write is the only one that readers see: before it the table has
its old content, after it the new one.  Parts that a change does not touch stay where
they are.  One writer at a time may change a table; replaced parts stay on disk for
readers that still use them, and are yours to remove.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Parts of a new keyed table.
BUCKETS = 64

_MANIFEST = "step long, columns string, parts map<string,string>, notes map<string,string>"


@dataclass
class Version:
    """The parts of a table by name, each with its folder, and the notes that its last writer left."""

    step: int = 0
    columns: StructType | None = None
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


def latest(spark: SparkSession, path: str) -> Version:
    """The table's current version; one without parts before the first."""
    try:
        row = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest").orderBy(F.desc("step")).first()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        row = None
    return Version(row["step"], StructType.fromJson(json.loads(row["columns"])), row["parts"], row["notes"]) if row else Version()


def commit(spark: SparkSession, path: str, version: Version) -> None:
    """Makes ``version`` the current one."""
    row = (version.step, version.columns.json(), version.parts, version.notes)
    spark.createDataFrame([row], _MANIFEST).coalesce(1).write.mode("append").parquet(f"{path}/manifest")


def new_part(path: str) -> str:
    return f"{path}/parts/{uuid.uuid4().hex}"


def read_parts(spark: SparkSession, version: Version, names: list[str] | None = None) -> DataFrame:
    folders = [version.parts[n] for n in (version.parts if names is None else names) if n in version.parts]
    reader = spark.read.schema(version.columns)
    return reader.parquet(*folders) if folders else spark.createDataFrame([], version.columns)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as its last complete change left it."""
    version = latest(spark, path)
    if version.columns is None:
        raise ValueError(f"{path} holds no table yet")
    return read_parts(spark, version)


def upsert(
    spark: SparkSession, path: str, updates: DataFrame, keys: list[str], order_col: str | None = None, add: list[str] | None = None, notes: dict[str, str] | None = None
) -> None:
    """Brings ``updates`` into the table, which keeps one row per key.

    The newest row stays: the one with the greatest ``order_col``, or the update where
    there is none or at a tie.  Columns named in ``add`` are summed instead, null only
    where all values are.  Rows of a key are reduced before they are shuffled, and only
    the parts that hold a key of ``updates`` are written anew.
    """
    old = latest(spark, path)
    buckets = int(old.notes.get("buckets", BUCKETS))
    updates = updates.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).checkpoint()
    columns = [c for c in updates.columns if c != "_bucket"]
    changed = [str(r["_bucket"]) for r in updates.select("_bucket").distinct().collect()]
    rows = updates.withColumn("_new", F.lit(1))
    if any(b in old.parts for b in changed):
        bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("_bucket")
        rows = rows.unionByName(read_parts(spark, old, changed).select(*columns, bucket, F.lit(0).alias("_new")))
    newest = F.struct(*([order_col] if order_col else []), "_new")
    others = [c for c in columns if c not in keys]
    merged = rows.groupBy("_bucket", *keys).agg(*((F.sum(c) if c in (add or []) else F.max_by(F.struct(c), newest)[c]).alias(c) for c in others))
    folder = new_part(path)
    merged.select(*columns, "_bucket").repartition(max(len(changed), 1), "_bucket").write.partitionBy("_bucket").parquet(folder)
    parts = {**old.parts, **{b: f"{folder}/_bucket={b}" for b in changed}}
    commit(spark, path, Version(old.step + 1, updates.select(columns).schema, parts, {**old.notes, "buckets": str(buckets), **(notes or {})}))
