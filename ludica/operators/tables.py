"""Warehouse tables: versioned Parquet folders with copy-on-write overwrite, upsert, update and delete.

Parquet files cannot be changed in place, and a job must never overwrite the folder it is reading.
So every change writes a complete new version folder `<table>/v-<stamp>-<id>/` and Spark's committer
marks it with `_SUCCESS` only when every task has finished. Readers take the newest committed version,
so a table is swapped in only when complete, and a job stopped half way leaves the old version
current; rerunning it produces the same table. Append-only tables (raw imports, logs) instead add one
committed `load-...` folder per load and are read as the union of their committed loads.

A keyed table is split into partitions by a hash of its key. Merging changes into it writes only the
partitions that hold a changed key; the new version is a list of partitions, most of which stay where an
earlier version wrote them. `_SUCCESS` is added last, so the list is complete whenever a reader sees it.

Old versions are kept (they are the table's history); removing them is an operations decision.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = "v-"
_LOAD = "load-"
_ROWS = "_ROWS"  # row count of a committed version, observed while it was written
_PARTS = "_PARTS"  # key, schema and partitions of a keyed version
_BUCKET = "_bucket"


def _stamp() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


@dataclass
class Warehouse:
    """A folder of named tables, on any file system Spark can write to."""

    spark: SparkSession
    root: str

    # -- file system -------------------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _children(self, name: str, prefix: str) -> list[str]:
        """Names of the table's sub-folders starting with `prefix`, sorted (oldest first)."""
        fs, p = self._fs(self.table_dir(name))
        if not fs.exists(p):
            return []
        return sorted(
            st.getPath().getName()
            for st in fs.listStatus(p)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)
        )

    def _committed(self, name: str, prefix: str) -> list[str]:
        base = self.table_dir(name)
        return [c for c in self._children(name, prefix) if self._exists(f"{base}/{c}/_SUCCESS")]

    def table_dir(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # -- reading -----------------------------------------------------------------------------
    def current_path(self, name: str) -> str | None:
        """The newest committed version: checked from the newest down, so history does not slow reads."""
        base = self.table_dir(name)
        for child in reversed(self._children(name, _VERSION)):
            if self._exists(f"{base}/{child}/_SUCCESS"):
                return f"{base}/{child}"
        return None

    def read(self, name: str) -> DataFrame | None:
        """The newest committed version of a table, or None when it was never written."""
        path = self.current_path(name)
        return self._scan(path) if path else None

    def _scan(self, path: str) -> DataFrame:
        listed = self._read_text(f"{path}/{_PARTS}")
        return self._read_parts(json.loads(listed)) if listed else self.spark.read.parquet(path)

    def _read_parts(self, version: dict, only: set[int] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(version["schema"])
        paths = [f"{self.root.rstrip('/')}/{p}" for b, p in version["parts"].items() if only is None or int(b) in only]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def has_rows(self, name: str, predicate: Column | None = None) -> bool:
        """Cheap probe: does the table exist and hold at least one (matching) row?

        Without a predicate the row count recorded with the version answers it without a job.
        """
        path = self.current_path(name)
        if path is None:
            return False
        if predicate is None:
            recorded = self._read_text(f"{path}/{_ROWS}")
            if recorded is not None:
                return int(recorded) > 0
        df = self._scan(path)
        if predicate is not None:
            df = df.where(predicate)
        return not df.limit(1).isEmpty()

    def read_if_rows(self, name: str, predicate: Column | None = None) -> DataFrame | None:
        """The current version when it holds at least one (matching) row, else None; one listing."""
        path = self.current_path(name)
        if path is None:
            return None
        df = self._scan(path)
        if predicate is None:
            recorded = self._read_text(f"{path}/{_ROWS}")
            if recorded is not None:
                return df if int(recorded) > 0 else None
        probe = df.where(predicate) if predicate is not None else df
        return None if probe.limit(1).isEmpty() else df

    def _read_text(self, path: str) -> str | None:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream))
            return reader.readLine()
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def _committed_with_prefix(self, name: str, prefix: str) -> bool:
        base = self.table_dir(name)
        return any(self._exists(f"{base}/{c}/_SUCCESS") for c in self._children(name, prefix))

    def has_version(self, name: str, label: str) -> bool:
        """Whether a version written under `label` was committed."""
        base = self.table_dir(name)
        return any(
            self._exists(f"{base}/{c}/_SUCCESS") for c in self._children(name, _VERSION) if c.endswith(f"-{label}")
        )

    # -- writing -----------------------------------------------------------------------------
    def overwrite(self, name: str, df: DataFrame, label: str | None = None, cluster_by=None) -> DataFrame:
        """Replace the whole table: write a new version, committed atomically by Spark's committer."""
        # Always a fresh folder: a stopped attempt's leftovers are never reused or deleted.
        path = f"{self.table_dir(name)}/{_VERSION}{_stamp()}{'-' + label if label else ''}"
        writer_df = df
        if cluster_by:
            writer_df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        observed = Observation()
        writer_df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self._write_text(f"{path}/{_ROWS}", str(observed.get["rows"]))
        return self.spark.read.parquet(path)

    def upsert(self, name: str, source: DataFrame, keys: list[str], label: str | None = None) -> DataFrame:
        """Replace whole rows on a key match, insert the rest; other rows stay.

        `source` must hold one row per key. Fields the source lacks are lost on replaced rows.
        """
        current = self.read(name)
        if current is None:
            merged = source
        else:
            kept = current.join(source.select(*keys), on=keys, how="left_anti")
            merged = kept.unionByName(source, allowMissingColumns=True)
            merged = merged.select(*[c for c in current.columns if c in merged.columns],
                                   *[c for c in merged.columns if c not in current.columns])
        return self.overwrite(name, merged, label)

    def overwrite_keyed(self, name: str, df: DataFrame, keys: list[str], buckets: int | None = None, label: str | None = None) -> DataFrame:
        """Replace the whole table by one that `merge_keyed` can change in parts; `df` has one row per key.

        `buckets` is the number of partitions for good; by default as many as a shuffle has.
        """
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        version = {"keys": keys, "buckets": buckets, "schema": df.schema.jsonValue(), "parts": {}}
        rows = df.withColumn(_BUCKET, self._bucket(version)).repartition(_BUCKET)
        return self._commit_parts(name, version, self._write_parts(name, rows), label)

    def overwrite_in_cells(self, name: str, df: DataFrame, cell: Column, order: list[str]) -> DataFrame:
        """Replace the whole table; no file holds rows of two cells, and the rows of a file are in order.

        A cell with very many rows is split into several files.
        """
        version = {"keys": [], "schema": df.schema.jsonValue(), "parts": {}}
        rows = df.withColumn(_BUCKET, cell).repartitionByRange(_BUCKET, *order).sortWithinPartitions(_BUCKET, *order)
        return self._commit_parts(name, version, self._write_parts(name, rows), None)

    def merge_keyed(self, name: str, changed: DataFrame, gone: DataFrame | None = None, label: str | None = None) -> DataFrame:
        """Replace or insert the whole rows `changed`, delete the keys `gone`, and rewrite no partition without either.

        Both are read more than once, so they should be stored or cheap. Without any change no version is written.
        """
        path = self.current_path(name)
        version = json.loads(self._read_text(f"{path}/{_PARTS}"))
        keys, columns = version["keys"], T.StructType.fromJson(version["schema"]).names
        touched = changed.select(*keys) if gone is None else changed.select(*keys).unionByName(gone.select(*keys))
        buckets = {r[0] for r in touched.select(self._bucket(version)).distinct().collect()}
        if not buckets:
            return self._read_parts(version)
        match = [F.col(f"kept.{k}").eqNullSafe(F.col(f"touched.{k}")) for k in keys]
        kept = self._read_parts(version, buckets).alias("kept").join(touched.alias("touched"), match, "left_anti")
        merged = kept.select(*columns).unionByName(changed.select(*columns))
        written = self._write_parts(name, merged.withColumn(_BUCKET, self._bucket(version)).repartition(_BUCKET))
        version["parts"] = {b: p for b, p in version["parts"].items() if int(b) not in buckets}
        return self._commit_parts(name, version, written, label)

    def partitions_with(self, name: str, rows: DataFrame) -> set[int]:
        """Partitions of a keyed table in which the keys of `rows` belong."""
        return {r[0] for r in rows.select(self._bucket(self._version(name))).distinct().collect()}

    def in_partitions(self, name: str, partitions: set[int]) -> Column:
        """Whether the key of a row belongs in one of these partitions of a keyed table."""
        return self._bucket(self._version(name)).isin(sorted(partitions))

    def replace_partitions(self, name: str, partitions: set[int], df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace these partitions of a keyed table by `df`, which holds all rows that belong there and no others."""
        version = self._version(name)
        columns = T.StructType.fromJson(version["schema"]).names
        written = self._write_parts(name, df.select(*columns, self._bucket(version).alias(_BUCKET)).repartition(_BUCKET))
        version["parts"] = {b: p for b, p in version["parts"].items() if int(b) not in partitions}
        return self._commit_parts(name, version, written, label)

    def _version(self, name: str) -> dict:
        return json.loads(self._read_text(f"{self.current_path(name)}/{_PARTS}"))

    def _bucket(self, version: dict) -> Column:
        return F.pmod(F.xxhash64(*version["keys"]), F.lit(version["buckets"])).cast("int")

    def _write_parts(self, name: str, rows: DataFrame) -> dict[str, str]:
        """Writes rows by partition, not yet visible to readers; returns the folder of each partition."""
        folder = f"parts-{_stamp()}"
        rows.write.mode("errorifexists").partitionBy(_BUCKET).parquet(f"{self.table_dir(name)}/{folder}")
        fs, p = self._fs(f"{self.table_dir(name)}/{folder}")
        found = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
        return {f.partition("=")[2]: f"{name}/{folder}/{f}" for f in found if f.startswith(f"{_BUCKET}=")}

    def _commit_parts(self, name: str, version: dict, written: dict[str, str], label: str | None) -> DataFrame:
        version["parts"] |= written
        path = f"{self.table_dir(name)}/{_VERSION}{_stamp()}{'-' + label if label else ''}"
        self._write_text(f"{path}/{_PARTS}", json.dumps(version))
        self._write_text(f"{path}/_SUCCESS", "")
        return self._read_parts(version)

    def update_matched(self, name: str, source: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
        """Set `columns` from `source` on rows whose key matches; never inserts."""
        current = self.read(name)
        if current is None:
            raise ValueError(f"table {name} does not exist")
        src = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
        joined = current.join(src, on=keys, how="left")
        out = joined.select(
            *[
                F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
                for c in current.columns
            ]
        )
        return self.overwrite(name, out)

    def delete_where(self, name: str, predicate: Column) -> tuple[DataFrame, int]:
        """Remove rows where `predicate` is true (null counts as false); returns the table and the count removed."""
        current = self.read(name)
        if current is None:
            raise ValueError(f"table {name} does not exist")
        hit = F.coalesce(predicate, F.lit(False))
        deleted = current.where(hit).count()
        kept = self.overwrite(name, current.where(~hit))
        return kept, deleted

    def append(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Add rows as one committed load; returns the load's rows and their count."""
        path = f"{self.table_dir(name)}/{_LOAD}{_stamp()}"
        df.write.mode("errorifexists").parquet(path)
        written = self.spark.read.parquet(path)
        return written, written.count()

    def append_once(self, name: str, df: DataFrame, label: str) -> bool:
        """Add rows as the load named `label` unless such a load is already committed (a replay).

        Returns whether anything was written. A load that failed part way has no `_SUCCESS` marker;
        it is left where it is and ignored by readers, and the load is written again in a new folder.
        """
        if self._committed_with_prefix(name, f"{_LOAD}{label}-"):
            return False
        df.write.mode("errorifexists").parquet(f"{self.table_dir(name)}/{_LOAD}{label}-{_stamp()}")
        return True

    def has_load(self, name: str, label: str) -> bool:
        """Whether the load named `label` is committed."""
        return self._committed_with_prefix(name, f"{_LOAD}{label}-")

    def read_load(self, name: str, label: str) -> DataFrame:
        """The rows of the committed load named `label`."""
        base = self.table_dir(name)
        return self.spark.read.parquet(f"{base}/{self._committed(name, f'{_LOAD}{label}-')[0]}")

    def read_appended(self, name: str) -> DataFrame | None:
        """All committed loads together, with every column that any of them has."""
        loads = self._committed(name, _LOAD)
        if not loads:
            return None
        return self.spark.read.option("mergeSchema", True).parquet(*[f"{self.table_dir(name)}/{d}" for d in loads])
