"""Storage layout of the three layers and atomic table replacement.

A lake is a root folder holding ``bronze``, ``silver`` and ``gold`` plus stream checkpoints.
Tables are Parquet and registered in the session catalog. Parquet has no transaction log,
so a table is replaced by writing a complete new directory and repointing the table at it:
readers see either the old or the new rows, and a failed write leaves the old rows in place.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    When the session names none, a folder under the SQL warehouse is registered, so
    ``DataFrame.checkpoint()`` and stream checkpoints have a durable home.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps start from files
    whose size the planner knows."""
    path = f"{shared_checkpoint_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


class Lake:
    """Paths, namespaces and table registration under one root folder."""

    def __init__(self, spark: SparkSession, root: str, keep_seconds: float = 6 * 3600):
        """``keep_seconds`` is how long a replaced version stays for readers that still use it.

        Versions are removed by the object that wrote them; those left by an earlier run stay.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_seconds = keep_seconds
        self._written: dict[str, dict[str, str]] = {}
        self._replaced: list[tuple[float, str]] = []
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "run") -> Lake:
        """A fresh lake for one run, inside the shared checkpoint folder."""
        base = shared_checkpoint_dir(spark).rstrip("/")
        return cls(spark, f"{base}/lake-{label}-{uuid.uuid4().hex[:12]}")

    def table_dir(self, table: str) -> str:
        layer, name = table.split(".", 1)
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def ensure_namespaces(self) -> None:
        """Create the bronze, silver and gold databases when missing."""
        for layer in LAYERS:
            self.ensure_database(layer)

    def location(self, table: str) -> str | None:
        """Storage location of a registered table, or None when it is not registered.

        A table of this lake that a previous session wrote but this session's catalog does
        not know, or knows from another lake, is registered again first (see ``reattach``).
        """
        if not self.spark.catalog.tableExists(table) and not self.reattach(table):
            return None
        found = self._registered_at(table)
        if not self.owns(found) and self.reattach(table):
            return self._registered_at(table)
        return found

    def _registered_at(self, table: str) -> str | None:
        for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
            if row[0] == "Location":
                return row[1]
        return None

    def _list(self, path: str) -> list[tuple[str, str, int, bool]]:
        """(name, path, modification time, is directory) of the entries under ``path``."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hadoop_path):
            return []
        return [(st.getPath().getName(), st.getPath().toString(), st.getModificationTime(), st.isDirectory())
                for st in fs.listStatus(hadoop_path)]

    def _replace_versions(self, table: str, parts: dict[str, str], whole: bool) -> None:
        """Note folders just written for ``table`` by partition ('' for all) and remove older
        ones of this object that were replaced ``keep_seconds`` ago."""
        now = time.monotonic()
        with self._lock:
            own = self._written.setdefault(table, {})
            self._replaced += [(now, own.pop(p)) for p in (list(own) if whole else parts) if p in own]
            own.update(parts)
            due = [path for at, path in self._replaced if now - at >= self.keep_seconds]
            self._replaced = [(at, path) for at, path in self._replaced if now - at < self.keep_seconds]
        for path in due:
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)

    def reattach(self, table: str) -> bool:
        """Register ``table`` from the newest complete version directory in this lake.

        Versions are the ``v-*`` directories that ``replace`` and ``replace_partitions``
        write, complete once they hold a success marker. A hash-bucketed table takes, for
        each bucket, the newest version that holds that bucket. Returns whether the table
        is registered afterwards.
        """
        versions = []
        for name, path, _, is_dir in self._list(self.table_dir(table)):
            if not (is_dir and name.startswith("v-")):
                continue
            entries = self._list(path)
            done = [mtime for n, _, mtime, _ in entries if n == "_SUCCESS"]
            if done:
                buckets = {n: p for n, p, _, d in entries if d and "=" in n}
                versions.append((done[0], path, buckets))
        if not versions:
            return False
        versions.sort(key=lambda v: v[:2])
        newest = versions[-1]
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.ensure_database(table.split(".", 1)[0])
        if not newest[2]:
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{_quote(newest[1])}'")
            return True
        column = next(iter(newest[2])).split("=", 1)[0]
        schema = self.spark.read.parquet(newest[1]).schema
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY ({column}) "
                       f"LOCATION '{_quote(newest[1])}'")
        latest: dict[str, str] = {}
        for _, _, buckets in versions:
            latest.update(buckets)
        for part, loc in sorted(latest.items()):
            value = part.split("=", 1)[1]
            self.spark.sql(f"ALTER TABLE {table} ADD PARTITION ({column}={value}) LOCATION '{_quote(loc)}'")
        return True

    def owns(self, location: str | None) -> bool:
        if location is None:
            return False
        root = self.root.split(":", 1)[-1].lstrip("/")
        return location.split(":", 1)[-1].lstrip("/").startswith(root + "/")

    def exists(self, table: str) -> bool:
        """Whether ``table`` is registered and stored in this lake."""
        return self.owns(self.location(table))

    def claim(self, table: str) -> None:
        """Unregister ``table`` when it points into another lake; its files stay untouched."""
        loc = self.location(table)
        if loc is not None and not self.owns(loc):
            self.spark.sql(f"DROP TABLE {table}")

    def register(self, table: str, path: str, schema=None) -> None:
        """Point ``table`` at the Parquet directory ``path``, creating it when missing.

        A table of this lake with the same schema is repointed in place; one with another
        schema, or one pointing into another lake, is registered anew.
        """
        loc = self.location(table)
        if loc is not None and (not self.owns(loc) or
                                (schema is not None and self.spark.table(table).schema != schema)):
            self.spark.sql(f"DROP TABLE {table}")
            loc = None
        if loc is not None:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{_quote(path)}'")
            self.spark.catalog.refreshTable(table)
        else:
            self.ensure_database(table.split(".", 1)[0])
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{_quote(path)}'")

    def ensure_database(self, database: str) -> None:
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{_quote(self.root + '/' + database)}'")

    def replace(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new directory and repoint ``table`` at it; returns the directory.

        A new directory per attempt means a retried or replayed write never touches files a
        reader may still be using. The table keeps its old rows if the write fails.
        """
        path = f"{self.table_dir(table)}/v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.register(table, path, df.schema)
        self._replace_versions(table, {"": path}, whole=True)
        return path

    def append(self, df: DataFrame, table: str) -> None:
        """Add the rows of ``df`` to ``table``, creating it when missing."""
        if not self.exists(table):
            self.replace(df, table)
            return
        df.write.mode("append").parquet(self.location(table))
        self.spark.catalog.refreshTable(table)

    def count(self, table: str) -> int:
        """Rows of ``table``, read from the file footers."""
        return self.read(table).count()

    def create_partitioned(self, df: DataFrame, table: str, column: str) -> str:
        """Write ``df`` partitioned by ``column`` to a new directory and register it as
        ``table`` with one catalog partition per value.

        A table that exists keeps its old rows until the new ones are written.
        """
        path = f"{self.table_dir(table)}/v-{uuid.uuid4().hex}"
        self.ensure_namespaces()
        self.claim(table)
        writer = df.write.mode("errorifexists").format("parquet").partitionBy(column)
        if self.exists(table):
            writer.save(path)
            self.reattach(table)
        else:
            writer.option("path", path).saveAsTable(table)
        self._replace_versions(table, {name: part for name, part, _, is_dir in self._list(path) if is_dir}, whole=True)
        return path

    def replace_partitions(self, df: DataFrame, table: str, column: str, values: list[int]) -> str:
        """Write ``df`` (rows of the partitions ``values`` only) to a new directory and repoint
        each of those partitions of ``table`` at it; other partitions are untouched.

        Each key lives in one partition, so a reader sees every key either before or after
        the change, never a mix of the two for one key.
        """
        path = f"{self.table_dir(table)}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").format("parquet").partitionBy(column).save(path)
        existing = {row[0].split("=", 1)[1] for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        for v in values:
            loc = _quote(f"{path}/{column}={v}")
            if str(v) in existing:
                self.spark.sql(f"ALTER TABLE {table} PARTITION ({column}={v}) SET LOCATION '{loc}'")
            else:
                self.spark.sql(f"ALTER TABLE {table} ADD PARTITION ({column}={v}) LOCATION '{loc}'")
        self.spark.catalog.refreshTable(table)
        self._replace_versions(table, {f"{column}={v}": f"{path}/{column}={v}" for v in values}, whole=False)
        return path

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """This lake's append-only ``table`` as a stream, read by path: another lake may have
        registered the same name."""
        reader = self.spark.readStream.schema(self.spark.table(table).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.table_dir(table))

    def read(self, table: str) -> DataFrame:
        """Current rows of a registered table, refreshed against repointing by other sessions."""
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)
