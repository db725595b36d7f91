"""A warehouse table kept as immutable Parquet versions.

Parquet has no in-place MERGE, and overwriting a path while reading from it
destroys the table. Each load therefore writes the whole new state to a new
version folder ``<root>/v=<n>``; the version becomes visible only when its
manifest ``<root>/_manifests/<n>.json`` exists, which is written after the data
job has committed. Readers take the newest version with a manifest, so the
old version stays readable until the new one is complete, and a failed write
leaves nothing visible. One writer per table is assumed.

The manifest records what the version applied (stream batch ids, file or
crawl names) so incremental loads can skip work they have already done.

The warehouse state (``StateTable``) can also grow by change sets: a version is
then a full state plus the rows that later loads changed, so a load writes in
proportion to its batch, and the state after every single load stays readable.

A table may be bucketed by a key (the warehouse state is bucketed by
``job_hash``): each version is then written by Spark's bucketed writer, one
file per bucket, and read back through a catalog table declaring the same
buckets. The next load's join on the key then reads the state already
partitioned and sorted, and only the batch side is shuffled.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators.merge import LOAD
from hirelens.schemas import RAW_JOBS, STATE_COLUMNS
from hirelens.sources import fs

MANIFESTS = "_manifests"
APPLIED = "_applied"
LAYOUTS = "_layouts"
BASES = "_bases"
CHANGES = "_changes"
SERIES = "_series"
# Change sets a state version may add to its full state before the next load writes a new one.
MAX_CHANGE_SETS = 16


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, bucket_by: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_by = bucket_by
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    @staticmethod
    def _version_name(n: int) -> str:
        return f"v={n:06d}"

    def versions(self) -> list[int]:
        names = fs.list_names(self.spark, f"{self.root}/{MANIFESTS}")
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))

    def latest_version(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def manifest(self, n: int | None = None) -> dict:
        n = self.latest_version() if n is None else n
        if n is None:
            return {}
        return json.loads(fs.read_text(self.spark, self._manifest_path(n)))

    def _manifest_path(self, n: int) -> str:
        return f"{self.root}/{MANIFESTS}/{n:06d}.json"

    def _layout_path(self, name: str) -> str:
        return f"{self.root}/{LAYOUTS}/{name.removeprefix('v=').removeprefix(BASES + '/')}"

    def _buckets_of(self, name: str) -> int | None:
        """The bucket count the folder ``name`` was written with; None when it is not known."""
        path = self._layout_path(name)
        return int(fs.read_text(self.spark, path)) if fs.exists(self.spark, path) else None

    def _read_folder(self, folder: str) -> DataFrame:
        path = f"{self.root}/{folder}"
        buckets = self._buckets_of(folder) if self.bucket_by else None
        if buckets is None:
            return self.spark.read.parquet(path)
        name = "hirelens_" + hashlib.md5(path.encode("utf-8")).hexdigest()[:20]
        if not self.spark.catalog.tableExists(name):
            schema = self.spark.read.parquet(path).schema
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            key = f"`{self.bucket_by}`"
            location = path.replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
        return self.spark.table(name)

    def read(self, n: int | None = None) -> DataFrame | None:
        n = self.latest_version() if n is None else n
        if n is None:
            return None
        return self._read_folder(self._version_name(n))

    def _write(self, df: DataFrame, folder: str) -> None:
        path = f"{self.root}/{folder}"
        if not self.bucket_by:
            df.write.mode("errorifexists").parquet(path)
            return
        name = "hirelens_write_" + hashlib.md5(path.encode("utf-8")).hexdigest()[:20]
        clustered = df.repartition(self.buckets, self.bucket_by)
        writer = clustered.write.bucketBy(self.buckets, self.bucket_by).sortBy(self.bucket_by)
        writer.option("path", path).mode("errorifexists").format("parquet").saveAsTable(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        fs.write_text(self.spark, self._layout_path(folder), str(self.buckets))

    def _next_number(self) -> int:
        folders = fs.list_names(self.spark, self.root) + fs.list_names(self.spark, f"{self.root}/{CHANGES}")
        written = [int(n[2:]) for n in folders if n.startswith("v=")]
        return max(written + self.versions() + [0]) + 1

    def stage(self, df: DataFrame) -> int:
        """Write ``df`` as a new, not yet visible version; returns its number."""
        n = self._next_number()
        self._write(df, self._version_name(n))
        return n

    def read_staged(self, n: int) -> DataFrame:
        return self._read_folder(self._version_name(n))

    def publish(self, n: int, meta: dict | None = None) -> int:
        """Make staged version ``n`` the visible one."""
        body = dict(meta or {}, version=n)
        fs.write_text(self.spark, self._manifest_path(n), json.dumps(body, sort_keys=True))
        return n

    def commit(self, df: DataFrame, meta: dict | None = None) -> int:
        """Write ``df`` as the next version and publish it.

        List-valued manifest fields (applied files, crawls) are also written
        as a small Parquet table per version, so later runs check what was
        already applied with one join instead of reading every manifest.
        """
        return self._publish_applied(self.stage(df), meta)

    def _publish_applied(self, n: int, meta: dict | None) -> int:
        body = {}
        for field, names in (meta or {}).items():
            if isinstance(names, DataFrame):
                rows = names.withColumnRenamed(names.columns[0], "name")
            elif isinstance(names, list) and names and all(isinstance(x, str) for x in names):
                rows = self.spark.createDataFrame([(x,) for x in names], "name string")
            else:
                body[field] = names
                continue
            path = f"{self.root}/{APPLIED}/{field}/v={n}"
            rows.write.mode("errorifexists").parquet(path)
            body[field] = names if isinstance(names, list) else {"count": self.spark.read.parquet(path).count()}
        return self.publish(n, body)

    def applied_names(self, field: str) -> DataFrame | None:
        """Names listed under ``field`` by published versions, as a one-column DataFrame."""
        path = f"{self.root}/{APPLIED}/{field}"
        published = self.versions()
        if not published or not fs.exists(self.spark, path):
            return None
        names = self.spark.read.parquet(path)
        return names.where(names["v"].isin(published)).select("name")

    def not_applied(self, df: DataFrame, field: str, col: str) -> DataFrame:
        """Rows of ``df`` whose ``col`` no published version has applied under ``field``."""
        done = self.applied_names(field)
        if done is None:
            return df
        return df.join(done.withColumnRenamed("name", col), col, "left_anti")


class TableSet(VersionedTable):
    """Tables that are published together: a version holds one folder per table, under one manifest."""

    def stage_all(self, tables: dict[str, DataFrame]) -> int:
        """Write ``tables`` as a new, not yet visible version; returns its number."""
        n = self._next_number()
        for name, df in tables.items():
            self._write(df, f"{self._version_name(n)}/{name}")
        return n

    def stage_series(self, tables: dict[str, DataFrame], part: str) -> str:
        """Write the tables of many versions at once, one version per value of the column ``part``; returns their folder."""
        series = f"{SERIES}/{uuid.uuid4().hex}"
        for name, df in tables.items():
            df.repartition(part).write.partitionBy(part).parquet(f"{self.root}/{series}/{name}")
        return series

    def publish_part(self, series: str, part: str, value: int) -> int:
        """Make the tables that ``stage_series`` wrote for one value of ``part`` the next visible version."""
        return self.publish(self._next_number(), {"series": series, "part": f"{part}={value}"})

    def _folder(self, name: str, n: int) -> tuple[str, bool]:
        """Where version ``n`` keeps the table ``name``, and whether it is part of a series."""
        manifest = self.manifest(n) if fs.exists(self.spark, self._manifest_path(n)) else {}
        if "series" in manifest:
            return f"{manifest['series']}/{name}/{manifest['part']}", True
        return f"{self._version_name(n)}/{name}", False

    def table(self, name: str, n: int | None = None) -> DataFrame | None:
        """The table ``name`` of version ``n``, or of the newest published one."""
        n = self.latest_version() if n is None else n
        if n is None:
            return None
        folder, in_series = self._folder(name, n)
        if in_series and not fs.exists(self.spark, f"{self.root}/{folder}"):  # no rows in this version
            whole = self._read_folder(folder.rsplit("/", 1)[0])
            return whole.drop(folder.rsplit("/", 1)[1].split("=")[0]).limit(0)
        return self._read_folder(folder)

    def every_version(self, name: str, schema: str) -> DataFrame:
        """The rows of the table ``name`` of all published versions together."""
        folders = [f"{self.root}/{self._folder(name, n)[0]}" for n in self.versions()]
        paths = [f for f in folders if fs.exists(self.spark, f)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


class StateTable(VersionedTable):
    """The warehouse state, keyed by ``job_hash``.

    ``commit`` writes a full state. ``commit_changes`` writes only the rows its
    loads changed (see ``operators.merge.load_changes``) and names the full
    state they add to; ``as_of`` reads the state after any one of those loads.
    """

    def commit_changes(self, changes: DataFrame, before: DataFrame, field: str, loads: DataFrame, meta: dict | None = None) -> int:
        """Publish the state after more loads as the next version.

        ``before`` is the state that they started from. ``loads`` lists them as
        (name, load_seq), load_seq being text, and is recorded under ``field``.
        """
        last = self.latest_version()
        manifest = self.manifest(last)
        base, sets = manifest.get("base"), manifest.get("change_sets", [])
        if last is None or len(sets) >= MAX_CHANGE_SETS:
            base, sets = f"{BASES}/{uuid.uuid4().hex}", []
            self._write(before.select(*STATE_COLUMNS), base)
        elif base is None:
            base = self._version_name(last)
        n = self._next_number()
        for superseded in ("false", "true"):  # one after the other, so that no task has to sort its rows by it
            part = changes.where(F.col("superseded") == F.lit(superseded == "true")).drop("superseded")
            part.write.parquet(f"{self.root}/{CHANGES}/{self._version_name(n)}/superseded={superseded}")
        return self._publish_applied(n, {**(meta or {}), field: loads, "base": base, "change_sets": [*sets, n]})

    def read(self, n: int | None = None) -> DataFrame | None:
        n = self.latest_version() if n is None else n
        manifest = self.manifest(n)
        if "change_sets" not in manifest:
            return super().read(n)
        return self._changed(manifest, ~F.col("superseded"))

    def changes(self, n: int) -> DataFrame:
        """The rows that the loads of version ``n`` changed, as each load (``load_seq``) left them."""
        path = f"{self.root}/{CHANGES}/{self._version_name(n)}"
        return self.spark.read.schema(T.StructType([*RAW_JOBS.fields, T.StructField(LOAD, T.StringType())])).parquet(path)

    def as_of(self, field: str, name: str) -> DataFrame:
        """The state right after the load ``name`` recorded under ``field``."""
        applied = self.spark.read.schema(f"name string, {LOAD} string, v int").parquet(f"{self.root}/{APPLIED}/{field}")
        load = applied.where((F.col("name") == name) & F.col("v").isin(self.versions())).first()
        if load is None:
            raise KeyError(name)
        manifest = self.manifest(load.v)
        if "change_sets" not in manifest:
            return self.read(load.v)
        earlier = (F.col("v") < load.v) & ~F.col("superseded")
        return self._changed(manifest, earlier | ((F.col("v") == load.v) & (F.col(LOAD) <= load[LOAD])))

    def _changed(self, manifest: dict, wanted: Column) -> DataFrame:
        """The full state of ``manifest`` with each key's newest ``wanted`` change in place of its rows.

        A state may hold a key more than once; a load changes all those rows, so all of them are taken.
        """
        base = self._read_folder(manifest["base"])
        schema = T.StructType(
            [*base.schema.fields, T.StructField(LOAD, T.StringType()), T.StructField("v", T.IntegerType()),
             T.StructField("superseded", T.BooleanType())]
        )
        folder = f"{self.root}/{CHANGES}"
        paths = [f"{folder}/{self._version_name(v)}" for v in manifest["change_sets"]]
        changes = self.spark.read.schema(schema).option("basePath", folder).parquet(*paths).where(wanted)
        newest = Window.partitionBy("job_hash").orderBy(F.desc("v"), F.desc(LOAD))
        changes = changes.withColumn("_age", F.rank().over(newest)).where("_age = 1").select(*base.columns)
        kept = base.join(changes.select("job_hash"), "job_hash", "left_anti")
        return kept.select(*base.columns).unionByName(changes)


BUCKETED_STATE_KEY = "spark.hirelens.bucketedState"


def state_table(spark: SparkSession, root: str) -> StateTable:
    """The warehouse state table: versions bucketed by ``job_hash``.

    Bucketed reads go through catalog tables (external, named
    ``hirelens_<hash>`` in the current database). Where the catalog is a
    shared metastore and such entries are unwanted, set
    ``spark.hirelens.bucketedState=false``: versions are then plain Parquet
    and each load shuffles the state for its join.
    """
    bucketed = str(spark.conf.get(BUCKETED_STATE_KEY, "true")).lower() != "false"
    return StateTable(spark, root, bucket_by="job_hash" if bucketed else None)


def materialize(df: DataFrame, name: str, kind: str, root: str | None = None) -> DataFrame:
    """Expose a model as a temporary view (``kind="view"``) or publish it as a
    new version of the table ``<root>/<name>`` (``kind="table"``)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if root is None:
            raise ValueError("a table needs a root folder")
        table = VersionedTable(df.sparkSession, f"{root.rstrip('/')}/{name}")
        return table.read(table.commit(df))
    raise ValueError(f"kind must be 'view' or 'table', not {kind!r}")


def current_state(spark: SparkSession, table: VersionedTable, base_path: str) -> DataFrame:
    """The newest version of a state table, or the base table at ``base_path`` before the first load."""
    return table.read() or spark.read.schema(RAW_JOBS).parquet(base_path)
