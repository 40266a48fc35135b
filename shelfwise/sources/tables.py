"""Layer tables on Parquet: versioned overwrites, checked appends, catalog names.

A :class:`LakeStore` owns one root folder (on a cluster, a shared file
system). Every overwrite writes a new version folder and then points the
catalog name at it, so a job never overwrites a path that its own plan reads,
and a failed write leaves the previous version readable under the same name.
Appends admit new columns; a column whose type conflicts with the table's is
rejected before anything is written. Each append is a part: a folder that is
written beside the table and becomes visible whole, by one rename. On a file
system without atomic folder renames, readers can see part of it meanwhile.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAKE_DIR_CONF = "spark.shelfwise.lake.dir"


class SchemaConflict(ValueError):
    """An append would change the type of an existing column."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder this library writes under.

    ``spark.shelfwise.lake.dir`` if set, else a ``shelfwise`` folder under the
    session's checkpoint directory (``spark.checkpoint.dir``), which on a
    cluster names a shared file system reachable from every executor.
    """
    root = spark.conf.get(LAKE_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/shelfwise"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local folder only on a local master.

    On a cluster the folder must be configured (``spark.checkpoint.dir``)
    to a file system every executor shares; a machine-local default would
    lose data with the machine, so none is invented there.
    """
    sc = spark.sparkContext
    ckpt = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(ckpt)
        return ckpt
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and layer tables")
    import tempfile

    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-checkpoint-"))
    return sc.getCheckpointDir()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def move_dir(spark: SparkSession, source: str, target: str) -> None:
    """Renames a folder; the target's parent is created when missing."""
    fs, src = _hadoop_path(spark, source)
    dst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"cannot rename {source} to {target}")


def new_part() -> str:
    """A unique folder name; later names sort last."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """All parts under a folder as one table; a column that a part lacks reads as null."""
    return spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(path)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class LakeStore:
    """Bronze, silver and gold tables under one root, named ``<prefix><layer>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, db_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.db_prefix = db_prefix

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "LakeStore":
        """A store in a new, uniquely named folder under the shared root."""
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return cls(spark, f"{shared_root(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}")

    # names and paths -------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.db_prefix}{layer}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{_quote(self.database(layer))}.{_quote(name)}"

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_database(self, layer: str) -> None:
        """Creates the layer's database when it is missing; idempotent."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(self.database(layer))} "
            f"LOCATION '{self.root}/{layer}/_db'"
        )

    # catalog ---------------------------------------------------------------
    def registered_location(self, layer: str, name: str) -> str | None:
        """Storage folder the catalog name points at, or None when the name is not registered."""
        if not self.spark.catalog.tableExists(f"{self.database(layer)}.{name}"):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(layer, name)}").collect()
        return next((r.data_type for r in rows if r.col_name == "Location"), None)

    @staticmethod
    def _same_location(location: str | None, path: str) -> bool:
        """Whether two spellings of a folder (with or without ``file:`` and slashes) are the same."""

        def bare(p: str) -> str:
            return re.sub(r"^[A-Za-z][\w+.-]*:", "", p).strip("/")

        return location is not None and bare(location) == bare(path)

    def register(self, layer: str, name: str, path: str) -> None:
        """Names ``path`` as ``layer.name``; re-creates the name when path or schema changed."""
        self.ensure_database(layer)
        full = self.table_name(layer, name)
        spark = self.spark
        location = self.registered_location(layer, name)
        if location is not None:
            if self._same_location(location, path) and spark.table(full).schema == spark.read.parquet(path).schema:
                spark.catalog.refreshTable(f"{self.database(layer)}.{name}")
                return
            spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet LOCATION '{path}'")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, name))

    # overwrite -------------------------------------------------------------
    def current_version(self, layer: str, name: str) -> str | None:
        """Folder of the newest complete version of an overwritten table, if any."""
        base = self.table_dir(layer, name)
        done = [
            d for d in list_dirs(self.spark, base)
            if d.startswith("v=") and path_exists(self.spark, f"{base}/{d}/_SUCCESS")
        ]
        return f"{base}/{done[-1]}" if done else None

    def overwrite(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replaces rows and schema of ``layer.name``; returns the table read back.

        The write goes to a new version folder, so it never destroys data the
        plan is still reading, and the name moves only after the write has
        succeeded.
        """
        path = f"{self.table_dir(layer, name)}/v={new_part()}"
        df.write.mode("errorifexists").parquet(path)
        self.register(layer, name, path)
        return self.spark.read.parquet(path)

    def read_current(self, layer: str, name: str) -> DataFrame | None:
        """This store's newest version of an overwritten table, or None; whatever the catalog name points at."""
        version = self.current_version(layer, name)
        return None if version is None else self.spark.read.parquet(version)

    # append ----------------------------------------------------------------
    def _appended_path(self, layer: str, name: str) -> str:
        """The folder of an appended table: that of its last rewrite, if there was one."""
        base = self.table_dir(layer, name)
        rewritten = [d for d in list_dirs(self.spark, base) if d.startswith("data-")]
        return f"{base}/{rewritten[-1] if rewritten else 'data'}"

    def _current_schema(self, layer: str, name: str) -> T.StructType | None:
        """Schema of an appended table: from the catalog when registered here, else from its files."""
        path = self._appended_path(layer, name)
        if self._same_location(self.registered_location(layer, name), path):
            return self.read(layer, name).schema
        if path_exists(self.spark, path):
            return read_parts(self.spark, path).schema
        return None

    @staticmethod
    def _conflicts(current: T.StructType, df: DataFrame, path: str) -> None:
        old = {f.name: f.dataType for f in current}
        for f in df.schema:
            if f.name in old and old[f.name].simpleString() != f.dataType.simpleString():
                raise SchemaConflict(
                    f"column {f.name!r} is {old[f.name].simpleString()} in {path}, "
                    f"append has {f.dataType.simpleString()}"
                )

    def check_append(self, df: DataFrame, layer: str, name: str) -> T.StructType | None:
        """Raises :class:`SchemaConflict` when ``df`` changes an existing column's type."""
        current = self._current_schema(layer, name)
        if current is not None:
            self._conflicts(current, df, self._appended_path(layer, name))
        return current

    def append(self, df: DataFrame, layer: str, name: str) -> str:
        """Appends ``df`` to the table folder, admitting new columns; returns the folder.

        The table's schema is the registered one plus any new columns of
        ``df``; it is known without reading the folder's file footers, so an
        append costs the same however large the table already is.
        """
        return self.publish(layer, name, self.stage(df, layer, name), df.schema)

    def stage(self, df: DataFrame, layer: str, name: str, part: str | None = None, partition_by: str | None = None) -> str:
        """Writes ``df`` beside the table, where no reader sees it; returns the name of the part."""
        self.check_append(df.drop(partition_by) if partition_by else df, layer, name)
        part = part or new_part()
        df.write.parquet(self.staged_path(layer, name, part), partitionBy=partition_by)
        return part

    def staged_path(self, layer: str, name: str, part: str) -> str:
        return f"{self.table_dir(layer, name)}/_staged/{part}"

    def staged_parts(self, layer: str, name: str) -> list[str]:
        """Complete parts that are written but not in the table."""
        parts = list_dirs(self.spark, f"{self.table_dir(layer, name)}/_staged")
        return [p for p in parts if path_exists(self.spark, f"{self.staged_path(layer, name, p)}/_SUCCESS")]

    def has_part(self, layer: str, name: str, part: str) -> bool:
        """Whether a part has become visible since the table was last rewritten."""
        return path_exists(self.spark, f"{self._appended_path(layer, name)}/{part}")

    def publish(self, layer: str, name: str, part: str, schema: T.StructType | None = None) -> str:
        """Adds a staged part to the table, all of its rows at once; returns the table's folder."""
        staged, path = self.staged_path(layer, name, part), self._appended_path(layer, name)
        current = self._current_schema(layer, name)
        merged = T.StructType(list(current.fields) if current is not None else [])
        for f in schema or self.spark.read.parquet(staged).schema:
            if f.name not in merged.fieldNames():
                merged = merged.add(f.name, f.dataType)
        move_dir(self.spark, staged, f"{path}/{part}")
        self._register_schema(layer, name, path, merged)
        return path

    def replace_appended(self, layer: str, name: str, part: str, schema: T.StructType) -> str:
        """Puts a staged part in the place of the whole table; the old folder stays. Nothing may append meanwhile."""
        path = f"{self.table_dir(layer, name)}/data-{part}"
        move_dir(self.spark, self.staged_path(layer, name, part), path)
        self._register_schema(layer, name, path, schema)
        return path

    def _register_schema(self, layer: str, name: str, path: str, schema: T.StructType) -> None:
        self.ensure_database(layer)
        full = self.table_name(layer, name)
        location = self.registered_location(layer, name)
        if location is not None:
            if self._same_location(location, path) and self.read(layer, name).schema == schema:
                self.spark.catalog.refreshTable(f"{self.database(layer)}.{name}")
                return
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE {full} ({cols}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")

    def read_appended(self, layer: str, name: str) -> DataFrame | None:
        """The appended table (by name when registered here), or None before the first append."""
        path = self._appended_path(layer, name)
        if self._same_location(self.registered_location(layer, name), path):
            return self.read(layer, name)
        if not path_exists(self.spark, path):
            return None
        return read_parts(self.spark, path)
