"""Publishing new versions of several tables at once.

A job that changes more than one table writes all of them to new folders first and then
names them in a list of current tables.  Readers follow the newest complete list, so they
see every table of a job changed or none, and a job that stops midway leaves nothing
visible.  Tables that a job doesn't change stay where they are.

One job publishes to a folder at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.tables import Tables

LISTS = "current_tables"


def published(spark: SparkSession, folder: str) -> tuple[int, dict[str, str]]:
    """The newest version's number and where its tables lie; ``(0, {})`` before the first."""
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{LISTS}")
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return 0, {}
    # A list without Spark's success marker was never finished.
    done = [path.getPath().getName() for path in files.listStatus(root)
            if files.exists(spark._jvm.org.apache.hadoop.fs.Path(path.getPath(), "_SUCCESS"))]
    if not done:
        return 0, {}
    newest = max(done, key=lambda name: int(name.split("-")[0]))
    rows = spark.read.schema("name string, path string").json(f"{folder}/{LISTS}/{newest}").collect()
    return int(newest.split("-")[0]), {row.name: row.path for row in rows}


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> int:
    """Write ``tables`` and make them current together; returns the new version's number."""
    number, paths = published(spark, folder)
    run = f"{number + 1}-{uuid.uuid4()}"
    for name, table in tables.items():
        paths[name] = f"{folder}/versions/{run}/{name}.parquet"
        table.write.parquet(paths[name])
    spark.createDataFrame(sorted(paths.items()), "name string, path string").coalesce(1).write.json(f"{folder}/{LISTS}/{run}")
    return number + 1


def current_tables(spark: SparkSession, base_dir: str, folder: str) -> Tables:
    """The tables of ``base_dir``, each in its newest version published to ``folder``."""
    return Tables(spark, base_dir, published(spark, folder)[1])
