"""Where jobs keep the tables and models they write.

``RunStore`` holds the intermediate tables of one run, ``Published`` the results
that later jobs find by name.  Both go below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local temporary folder: written
tables cut long lineages, so a lost executor only recomputes from the last
written table.  Each run writes into its own sub-folder, so overwriting a table
only ever replaces files this run made.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Writes in here delete their shuffle files at their end.  Whoever needs the result
    reads the written table, so many steps don't add up on the executors' disks."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class RunStore:
    """Tables written by one run, under ``<checkpoint dir>/cinechrono/<run id>``."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        base = root or f"{shared_root(spark)}/cinechrono"
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.root = f"{base}/{self.run_id}"
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        dynamic: bool = False,
    ) -> DataFrame:
        """Write ``df`` as parquet (overwrite) and return the table read back."""
        writer = df.write.mode("overwrite")
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.path(name)
        with _shuffles_removed(self.spark):
            writer.parquet(path)
        self._written.add(path)
        schema = df.schema
        if partition_by:
            rest = [f for f in schema.fields if f.name not in partition_by]
            parts = [schema[c] for c in partition_by]
            schema = type(schema)(rest + parts)
        return self.spark.read.schema(schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def remove(self) -> None:
        """Delete the tables that this object wrote, once no result reads them any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in self._written:
            path = jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(conf).delete(path, True)
        self._written.clear()


class Published:
    """Tables and models under lasting names, one set for each folder of input tables.

    Every name has two places.  A new copy is written in full to the free one; then
    a single appended row in the ``current`` table makes it the copy that readers
    get, and the earlier one is emptied.  A run that breaks off leaves the earlier
    copy in use, and the next run writes over what it left.  One run at a time may
    publish a name; a DataFrame of a copy can't be read after the next was published.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None):
        self.spark = spark
        folder = folder.rstrip("/")
        label = f"{folder.rsplit('/', 1)[-1]}-{hashlib.sha256(folder.encode()).hexdigest()[:8]}"
        self.root = f"{root or shared_root(spark) + '/cinechrono/published'}/{label}"

    def _current(self) -> DataFrame | None:
        """The place in use for each name, null before anything was published."""
        schema = "name string, version bigint, place string"
        try:
            log = self.spark.read.schema(schema).parquet(f"{self.root}/current")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return log.groupBy("name").agg(F.max_by(F.struct("version", "place"), "version").alias("at")).select("name", "at.*")

    def _place(self, name: str) -> tuple[int, str] | None:
        current = self._current()
        found = current.where(F.col("name") == name).collect() if current is not None else []
        return (found[0]["version"], found[0]["place"]) if found else None

    def names(self) -> list[str]:
        """Everything that was published, in order."""
        current = self._current()
        return sorted(r["name"] for r in current.select("name").collect()) if current is not None else []

    def path(self, name: str) -> str | None:
        """The folder of the copy in use, null if there is none."""
        at = self._place(name)
        return f"{self.root}/{name}/{at[1]}" if at else None

    def _replace(self, name: str, write) -> str:
        version, old = self._place(name) or (0, None)
        new = "b" if old == "a" else "a"
        write(f"{self.root}/{name}/{new}")
        row = self.spark.createDataFrame([(name, version + 1, new)], "name string, version bigint, place string")
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/current")
        if old:
            nothing = self.spark.createDataFrame([], "superseded string")
            nothing.write.mode("overwrite").parquet(f"{self.root}/{name}/{old}")
        return f"{self.root}/{name}/{new}"

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the copy that readers of ``name`` get from now on; returned as read back."""
        path = self._replace(name, lambda path: df.write.mode("overwrite").parquet(path))
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        if path is None:
            raise LookupError(f"nothing was published as {name}")
        return self.spark.read.parquet(path)

    def publish_model(self, model: PipelineModel, name: str) -> str:
        """Save a fitted pipeline in the same way; the folder it is in."""
        return self._replace(name, lambda path: model.write().overwrite().save(path))

    def read_model(self, name: str) -> PipelineModel | None:
        path = self.path(name)
        return PipelineModel.load(path) if path else None
