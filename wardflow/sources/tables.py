"""Reading the hospital tables.

Every table is one Parquet dataset named after the table inside a folder.
Reads use the declared schema (``schemas.SCHEMAS``); Catalyst then prunes
columns and pushes filters into the Parquet scan, so callers should select
and filter on the returned DataFrame rather than materialising it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, path: str | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema from ``base_dir``, or from ``path`` if given."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path or table_path(base_dir, name))


# Most rows a side may have to be sent whole to every executor.  The four
# catalogs (departments, services, staff, beds) keep the same size at every
# scale, far below this; ``bounded_broadcast`` checks it at run time.
BROADCAST_ROW_LIMIT = 2_000_000


# Size proofs already made in this process, by the exact set of files read.
_PROVEN: dict[tuple, bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, files: tuple | None = None) -> DataFrame:
    """Hint a broadcast join only when ``df`` is proven to hold at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound no hint
    is given and Spark falls back to a shuffled (sort-merge) join.  When
    ``files`` names the exact files ``df`` reads, the outcome is remembered
    for them: a rewritten table has new file names and is checked again.
    """
    key = (files, max_rows) if files else None
    if key is not None and key in _PROVEN:
        fits = _PROVEN[key]
    else:
        fits = df.limit(max_rows + 1).count() <= max_rows
        if key is not None:
            _PROVEN[key] = fits
    return F.broadcast(df) if fits else df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).stays``.

    ``catalog(name)`` returns a catalog table with a broadcast hint once its
    size has been checked (see ``bounded_broadcast``).  ``paths`` names tables that
    lie elsewhere.
    """

    def __init__(self, spark: SparkSession, base_dir: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.paths = paths or {}
        self._cache: dict[str, DataFrame] = {}
        self._catalogs: dict[str, DataFrame] = {}

    def catalog(self, name: str) -> DataFrame:
        if name not in self._catalogs:
            df = getattr(self, name)
            files = (self.spark.sparkContext.applicationId, *sorted(df.inputFiles()))
            self._catalogs[name] = bounded_broadcast(df, files=files)
        return self._catalogs[name]

    def changed(self, tables: dict[str, DataFrame]) -> Tables:
        """These tables with some replaced."""
        now = Tables(self.spark, self.base_dir, self.paths)
        now._cache = self._cache | tables
        return now

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "base_dir", "paths"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, self.paths.get(name))
        return self._cache[name]


def scan_table(df: DataFrame, key_column: str | None = None, key: str | None = None,
               period: tuple[str, str] | None = None) -> DataFrame:
    """Rows of a table, optionally restricted to one key and one period.

    A NULL or empty ``key`` means all rows; otherwise the key column must be
    equal to it.  ``period`` is ``(year, month)``; stock reads always name
    one.  Both filters are plain equalities, so they reach the Parquet scan.
    """
    out = df
    if period is not None:
        year, month = period
        out = out.where((F.col("period_year") == year) & (F.col("period_month") == month))
    if key_column is not None and key not in (None, ""):
        out = out.where(F.col(key_column) == key)
    return out
