"""A folder of Parquet tables published together: each commit names every table's data folders.

Jobs that change several tables (the assignment table and its audit log) write new folders first
and then publish them with one commit file. Readers take the highest commit, so a failed run
leaves the tables exactly as they were, and a table's history stays readable. An append adds a
folder to the table's list instead of copying the table. Files go through the Hadoop file system
of the path, so the store works on any storage the cluster shares.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMITS = "_commits"


class TableStore:
    """Tables under `root`, published by numbered commit files in `root/_commits`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())
        self._staged: dict[str, list[str]] = {}

    # -- commits

    def _commit_dir(self):
        return self._Path(f"{self.root}/{COMMITS}")

    def version(self) -> int:
        """Number of the latest commit; 0 when nothing is published."""
        d = self._commit_dir()
        if not self._fs.exists(d):
            return 0
        names = [s.getPath().getName() for s in self._fs.listStatus(d)]
        nums = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
        return max(nums, default=0)

    def manifest(self, version: int | None = None) -> dict[str, list[str]]:
        """Table name -> data folders at `version` (latest when None)."""
        return self._commit_body(version)["tables"]

    def schemas(self, version: int | None = None) -> dict[str, str]:
        """Table name -> declared schema (JSON) for tables whose schema was evolved."""
        return self._commit_body(version).get("schemas", {})

    def _commit_body(self, version: int | None) -> dict:
        version = self.version() if version is None else version
        if version == 0:
            return {"tables": {}}
        stream = self._fs.open(self._Path(f"{self.root}/{COMMITS}/{version:010d}.json"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)

    def meta(self, version: int | None = None) -> dict:
        """Free-form values published with the commit (such as the last applied batch)."""
        return self._commit_body(version).get("meta", {})

    def has(self, name: str) -> bool:
        return name in self.manifest()

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table's rows; under its declared schema when one was set, so columns added by
        an evolution read as null in files written before it."""
        folders = self.manifest(version)[name]
        declared = self.schemas(version).get(name)
        reader = self.spark.read.option("mergeSchema", "true")
        if declared:
            reader = reader.schema(T.StructType.fromJson(json.loads(declared)))
        return reader.parquet(*folders)

    def evolve(self, name: str, schema: T.StructType) -> int:
        """Publish `schema` as the table's declared schema; no data file is rewritten."""
        base = self.version()
        body = self._commit_body(base)
        schemas = {**body.get("schemas", {}), name: schema.json()}
        return self._publish(base + 1, body["tables"], schemas)

    def adopt(self, tables: dict[str, str]) -> int:
        """Publish existing folders or files as tables without copying them."""
        base = self.version()
        body = self._commit_body(base)
        merged = {**body["tables"], **{name: [path] for name, path in tables.items()}}
        return self._publish(base + 1, merged, body.get("schemas", {}))

    def _write(self, name: str, df: DataFrame) -> str:
        folder = f"{self.root}/{name}/part-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folder)
        return folder

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write the next version of a table and return it as stored, so that later steps of a run
        read it instead of computing it again. The next commit publishes it."""
        self._staged[name] = [self._write(name, df)]
        return self.spark.read.parquet(*self._staged[name])

    def commit(self, replace: dict[str, DataFrame] | None = None,
               append: dict[str, DataFrame] | None = None, meta: dict | None = None) -> int:
        """Write the given tables and publish them, with all staged ones, in one commit; return its number.

        `replace` tables get one new folder; `append` tables keep their folders and gain one. The
        commit file is created only if no other commit took its number, so two writers never
        publish the same version.
        """
        base = self.version()
        body = self._commit_body(base)
        tables = {**body["tables"], **self._staged}
        for name, df in (replace or {}).items():
            tables[name] = [self._write(name, df)]
        for name, df in (append or {}).items():
            tables[name] = tables.get(name, []) + [self._write(name, df)]
        version = self._publish(base + 1, tables, body.get("schemas", {}),
                                {**body.get("meta", {}), **(meta or {})})
        self._staged = {}
        return version

    def _publish(self, version: int, tables: dict[str, list[str]],
                 schemas: dict[str, str] | None = None, meta: dict | None = None) -> int:
        self._fs.mkdirs(self._commit_dir())
        final = self._Path(f"{self.root}/{COMMITS}/{version:010d}.json")
        draft = self._Path(f"{self.root}/{COMMITS}/{version:010d}.{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft, False)
        try:
            body = {"version": version, "tables": tables, "schemas": schemas or {},
                    "meta": meta if meta is not None else self.meta(version - 1)}
            out.write(bytearray(json.dumps(body), "utf-8"))
        finally:
            out.close()
        self._rename(draft, final)
        return version

    def _rename(self, draft, final) -> None:
        """Give a finished commit its number; fails if another writer took that first."""
        sc = self.spark.sparkContext
        fs = sc._jvm.org.apache.hadoop.fs
        context = fs.FileContext.getFileContext(self._fs.getUri(), sc._jsc.hadoopConfiguration())
        context.rename(draft, final, sc._gateway.new_array(fs.Options.Rename, 0))
