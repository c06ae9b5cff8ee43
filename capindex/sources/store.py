"""A market database on Parquet: append-only history and versioned snapshots.

Parquet files cannot be updated in place, so the store keeps two kinds of
tables under a writable root:

* **history** (``stock_bars``, ``index_bars``): the base table plus appended
  files under ``<root>/<name>/``, partitioned by month. An append writes only
  rows whose natural key is not yet stored, so a rerun, or a retry after a
  partly committed write, never adds a row twice.
* **snapshots** (``stocks``, ``stock_indexes``, ``memberships``): each
  refresh writes a whole new version to ``<root>/<name>/_versions/v=<tag>/``.
  Readers take the latest complete version (one holding ``_SUCCESS``), so old
  versions stay readable and a failed write is never seen.

Deleted stocks and indexes are remembered by id under ``<root>/deleted/<name>/``.
Every read of history or a snapshot leaves out their rows, so a later refresh,
whatever version it starts from, cannot bring them back.

Revised rows of history (``revise``) and whole compacted histories (``compact``) are
versions too: readers take the latest complete one, so they see either the old or the
new rows. A compacted version names the greatest id it holds. Later appends have greater
ids, so readers know which appended rows it already contains.

The base folder may be read-only; nothing is ever written there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capindex.functions import month_of
from capindex.schemas import TABLES
from capindex.sources.tables import read_table

HISTORY_KEYS = {
    "stock_bars": ["stock_id", "observation_date"],
    "index_bars": ["index_id", "observation_date"],
}

# Per table, the columns that refer to a stock or an index.
OWNERS = {
    "stocks": {"id": "stocks"},
    "stock_indexes": {"id": "stock_indexes"},
    "stock_bars": {"stock_id": "stocks"},
    "index_bars": {"index_id": "stock_indexes"},
    "memberships": {"stock_id": "stocks", "index_id": "stock_indexes"},
}


class TableStore:
    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        self.spark = spark
        self.base_dir = base_dir
        self.root = root.rstrip("/")
        self._base_top: dict[str, int] = {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    # -- deletes -------------------------------------------------------------
    def delete(self, name: str, ids: DataFrame) -> None:
        """Delete the stocks or indexes with these ids, and all that refers to them."""
        ids.select(F.col("id").cast("long")).distinct().write.mode("append").parquet(f"{self.root}/deleted/{name}")

    def _without_deleted(self, name: str, rows: DataFrame) -> DataFrame:
        for column, owner in OWNERS[name].items():
            path = f"{self.root}/deleted/{owner}"
            if self._exists(path):
                deleted = self.spark.read.schema("id long").parquet(path).withColumnRenamed("id", column)
                rows = rows.join(deleted, column, "left_anti")
        return rows.select(*TABLES[name].names)

    # -- history -------------------------------------------------------------
    def appended_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def appended(self, name: str, dates: list | None = None) -> DataFrame:
        """Rows appended by this store, without the base table; only the
        month folders of ``dates`` are read when they are given."""
        schema = TABLES[name]
        path = self.appended_path(name)
        if not self._has_data(path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        if dates is not None:
            months = sorted({d.strftime("%Y-%m") for d in dates})
            rows = rows.where(F.col("month").isin(months) & F.col("observation_date").isin(list(dates)))
        return rows.select(*schema.names)

    def _has_data(self, path: str) -> bool:
        return any(c.startswith("month=") for c in self._children(path))

    def history(self, name: str, dates: list | None = None) -> DataFrame:
        """Base rows plus every committed append, revised rows in place of those
        they replace; only rows dated ``dates`` when they are given (the filter
        reaches the Parquet scans)."""
        compacted, appended = self._compacted(name), self.appended(name, dates)
        if compacted:
            path, top, _ = compacted
            base = self.spark.read.schema(TABLES[name]).parquet(path).select(*TABLES[name].names)
            appended = appended.where(F.col("id") > top)
        else:
            base = read_table(self.spark, self.base_dir, name)
        if dates is not None:
            base = base.where(F.col("observation_date").isin(list(dates)))
        rows = base.unionByName(appended)
        revised = self._revisions(name)
        if revised is not None:
            rows = rows.join(revised.select(*HISTORY_KEYS[name]), HISTORY_KEYS[name], "left_anti").unionByName(
                revised if dates is None else revised.where(F.col("observation_date").isin(list(dates)))
            )
        return self._without_deleted(name, rows)

    # -- versioned folders -------------------------------------------------------
    def _latest(self, folder: str) -> str | None:
        """The latest complete version in a folder of numbered versions."""
        path = f"{self.root}/{folder}"
        done = [v for v in self._children(path) if v.startswith("v=") and self._exists(f"{path}/{v}/_SUCCESS")]
        return max(done, default=None)

    def _next(self, folder: str) -> str:
        latest = self._latest(folder)
        return f"v={int(latest[2:10]) + 1 if latest else 1:08d}"

    def write_version(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the next version of a table that readers see whole."""
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/{self._next(name)}")

    def read_version(self, name: str, schema: str) -> DataFrame:
        """The latest version of such a table; no rows if there is none."""
        latest = self._latest(name)
        if latest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{latest}")

    def count(self, path_name: str) -> int:
        """Rows of a table written under the store's root, 0 if there is none."""
        path = f"{self.root}/{path_name}"
        return self.spark.read.parquet(path).count() if self._exists(f"{path}/_SUCCESS") else 0

    # -- whole new table sets ------------------------------------------------------
    def current(self) -> TableStore:
        """The store over the latest complete table set, or this one if there is none."""
        latest = self._latest("table_sets")
        if latest is None:
            return self
        path = f"{self.root}/table_sets/{latest}"
        return TableStore(self.spark, path, f"{path}/changes").current()

    def replace_tables(self, changed: dict[str, DataFrame]) -> TableStore:
        """Write a new set of all stored tables, ``changed`` ones in place of their own,
        and return the store over it. The set counts once its last file, the mark, is
        there, so readers of ``current`` see all old tables or all new ones."""
        path = f"{self.root}/table_sets/{self._next('table_sets')}"
        for name in OWNERS:
            read = self.history_with_days if name in HISTORY_KEYS else self.snapshot
            rows = changed[name] if name in changed else read(name)
            rows.select(*TABLES[name].names).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
        fs, mark = self._fs(f"{path}/_SUCCESS")
        fs.create(mark).close()
        return self.current()

    # -- revised and compacted history ---------------------------------------------
    def _compacted(self, name: str) -> tuple[str, int, str] | None:
        """Path of the compacted history, the greatest id it holds and the version of
        the revisions in it."""
        latest = self._latest(f"compacted/{name}")
        if latest is None:
            return None
        _, top, revision = latest.split("_")
        return f"{self.root}/compacted/{name}/{latest}", int(top[4:]), revision[4:]

    def _revisions(self, name: str) -> DataFrame | None:
        """Revised rows that aren't yet part of the compacted history."""
        latest, compacted = self._latest(f"revised/{name}"), self._compacted(name)
        if latest is None or compacted and compacted[2] == latest[2:]:
            return None
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.root}/revised/{name}/{latest}")

    def revise(self, name: str, rows: DataFrame) -> None:
        """Put ``rows``, one per natural key, in place of all stored rows of their keys.
        They get new ids above every stored one."""
        keys = HISTORY_KEYS[name]
        top_id = self._top_id(name, self.history(name))
        new = rows.withColumn("id", top_id + 1 + F.monotonically_increasing_id()).select(*TABLES[name].names)
        earlier = self._revisions(name)
        if earlier is not None:
            new = new.unionByName(earlier.join(rows.select(*keys), keys, "left_anti"))
        self.write_version(f"revised/{name}", new)

    def compact(self, name: str) -> DataFrame:
        """Fold appended and revised rows into one history by month, with few files per
        month and without pure copies: dated rows equal in all but their id, of which
        the one with the highest id stays. Returns the history read back.

        A run that stops midway leaves no complete version, so the old one stays in
        use. Without new rows or copies nothing is written."""
        columns = [c for c in TABLES[name].names if c != "id"]
        rows = self.history(name)
        dated = rows.where(F.col("observation_date").isNotNull()).groupBy(*columns).agg(F.max("id").alias("id"))
        kept = dated.select(*TABLES[name].names).unionByName(rows.where(F.col("observation_date").isNull()))
        top = rows.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        compacted, revised = self._compacted(name), self._latest(f"revised/{name}")
        if compacted and compacted[1] == top and self._revisions(name) is None:
            return rows
        version = f"{self._next(f'compacted/{name}')}_top={top}_rev={revised[2:] if revised else ''}"
        # Spark sizes the partitions by what each month holds.
        months = kept.withColumn("month", month_of("observation_date")).hint("rebalance", "month")
        months.write.mode("overwrite").partitionBy("month").parquet(f"{self.root}/compacted/{name}/{version}")
        return self.history(name)

    def _top_id(self, name: str, extra: DataFrame) -> int:
        """The greatest stored id: that of the base table, read once per
        store, or of the rows this store wrote (``extra``), which lie above it."""
        if name not in self._base_top:
            base = read_table(self.spark, self.base_dir, name, ["id"])
            self._base_top[name] = base.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        revised = self._revisions(name)
        if revised is not None:
            extra = extra.unionByName(revised)
        written = extra.agg(F.max("id")).first()[0]
        return max(self._base_top[name], written or 0)

    def append_new(
        self, name: str, batch: DataFrame, order_by: list[str] | None = None, dates: list | None = None
    ) -> DataFrame:
        """Append the rows of ``batch`` whose natural key is not stored yet.

        New rows get ids above every stored id (unique, increasing with
        ``order_by`` when given). ``dates``, when given, are all the dates the
        batch holds, so only stored rows of those dates are checked. Returns
        the rows this store has appended, read back.
        """
        keys = HISTORY_KEYS[name]
        stored = self.history(name, dates)
        # A batch may repeat a key; one row per key is written.
        fresh = batch.dropDuplicates(keys).join(
            stored.where(F.col("observation_date").isNotNull()).select(*keys).distinct(), keys, "left_anti"
        )
        top_id = self._top_id(name, self.appended(name))
        if order_by:
            fresh = fresh.orderBy(*order_by)
        rows = fresh.withColumn("id", top_id + 1 + F.monotonically_increasing_id()).select(*TABLES[name].names)
        rows = rows.withColumn("month", month_of("observation_date"))
        rows.write.mode("append").partitionBy("month").parquet(self.appended_path(name))
        return self.appended(name)

    # -- day segments ---------------------------------------------------------
    def day_path(self, name: str, tag: str | None = None) -> str:
        base = f"{self.root}/{name}_by_day"
        return base if tag is None else f"{base}/day={tag}"

    def day_rows(self, name: str, tag: str) -> DataFrame:
        schema = TABLES[name]
        if not self._exists(f"{self.day_path(name, tag)}/_SUCCESS"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.day_path(name, tag))

    def _day_segments(self, name: str, exclude: str | None = None) -> DataFrame:
        schema = TABLES[name]
        out = self.spark.createDataFrame([], schema)
        base = self.day_path(name)
        tags = [c[4:] for c in self._children(base) if c.startswith("day=")]
        paths = [self.day_path(name, t) for t in sorted(tags) if t != exclude and self._exists(f"{self.day_path(name, t)}/_SUCCESS")]
        if paths:
            out = self.spark.read.schema(schema).parquet(*paths)
        return out

    def history_with_days(self, name: str, exclude: str | None = None) -> DataFrame:
        """History plus the rows of every day segment (but ``exclude``)."""
        segments = self._without_deleted(name, self._day_segments(name, exclude=exclude))
        return self.history(name).unionByName(segments)

    def write_day(self, name: str, batch: DataFrame, tag: str) -> DataFrame:
        """Write the rows a daily run produces for day ``tag``, replacing that
        day's earlier segment, so a day applied again (say after a late bar)
        leaves exactly one row per key. Keys already in history are skipped;
        ids are above every other stored id."""
        keys = HISTORY_KEYS[name]
        day = dt.date.fromisoformat(tag)
        stored = self.history(name, [day])
        fresh = batch.dropDuplicates(keys).join(
            stored.where(F.col("observation_date").isNotNull()).select(*keys).distinct(), keys, "left_anti"
        )
        top_id = self._top_id(name, self.appended(name).unionByName(self._day_segments(name, exclude=tag)))
        rows = fresh.withColumn("id", top_id + 1 + F.monotonically_increasing_id()).select(*TABLES[name].names)
        rows.write.mode("overwrite").parquet(self.day_path(name, tag))
        return self.day_rows(name, tag)

    # -- snapshots -----------------------------------------------------------
    def versions_path(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def versions(self, name: str) -> list[str]:
        """Complete version tags of a snapshot table, oldest first."""
        base = self.versions_path(name)
        tags = []
        for child in self._children(base):
            if child.startswith("v=") and self._exists(f"{base}/{child}/_SUCCESS"):
                tags.append(child[2:])
        return sorted(tags)

    def latest_tag(self, name: str) -> str:
        """The tag of the latest version, or one before every day."""
        return max(self.versions(name), default="0000")

    def snapshot(self, name: str, before: str | None = None) -> DataFrame:
        """The latest complete version (older than ``before`` when given),
        or the base table when there is none."""
        tags = [t for t in self.versions(name) if before is None or t < before]
        rows = self.version(name, tags[-1]) if tags else read_table(self.spark, self.base_dir, name)
        return self._without_deleted(name, rows)

    def version(self, name: str, tag: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.versions_path(name)}/v={tag}")

    def write_snapshot(self, name: str, df: DataFrame, tag: str) -> DataFrame:
        """Write ``df`` as version ``tag`` of a snapshot table and read it back."""
        path = f"{self.versions_path(name)}/v={tag}"
        df.select(*TABLES[name].names).write.mode("overwrite").parquet(path)
        return self.version(name, tag)

    def write_table(self, path_name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a derived table (quarantine, report, restated history)."""
        path = f"{self.root}/{path_name}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path
