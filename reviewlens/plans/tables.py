"""Access to the input tables of a data folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.models.spec import ModelSpec, load_lexicon_specs, load_spec


class Tables:
    """Reads ``<root>/<name>.parquet`` lazily; scans prune columns and push filters."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """The table, spread over every task slot when its scan yields fewer tasks.

        Scoring costs CPU per row, so a table stored as one or two large
        row groups would otherwise be scored by one or two tasks.  Only a
        bare scan is inspected (counting its partitions runs nothing), and a
        scan that already has a task per slot, as any large table does, is
        returned unchanged, so no shuffle is added at scale.
        """
        df = self.read(name)
        slots = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < slots:
            return df.repartition(slots)
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    def model(self, model_id: str | None = None) -> ModelSpec:
        """The named model, or the catalog's default, with its lexicon when it has one."""
        return load_spec(self.read("model_specs"), self.read("lexicon_weights"), model_id)

    def lexicon_models(self) -> list[ModelSpec]:
        return load_lexicon_specs(self.read("model_specs"), self.read("lexicon_weights"))
