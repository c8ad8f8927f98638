"""Batch and streaming readers for a directory of input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from decoytrail import schemas
from decoytrail.storage import paths

TABLE_SCHEMAS = {
    "base_nodes": schemas.NODES_SCHEMA,
    "observed_nodes": schemas.NODES_SCHEMA,
    "base_edges": schemas.EDGES_SCHEMA,
    "observed_edges": schemas.EDGES_SCHEMA,
    "node_changes": schemas.NODE_CHANGES_SCHEMA,
    "edge_changes": schemas.EDGE_CHANGES_SCHEMA,
    "walk_steps": schemas.WALK_STEPS_SCHEMA,
    "node_lines": schemas.NODE_LINES_SCHEMA,
    "site_snapshots": schemas.SNAPSHOT_RECORDS_SCHEMA,
    "site_manifests": schemas.MANIFESTS_SCHEMA,
}


@dataclass(frozen=True)
class InputTables:
    """Reads tables from ``<folder>/<name>.parquet``, a file or directory. Only requested tables need to exist."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        path = self.path(name)
        if paths.is_file(self.spark, path):
            # The file source requires a directory or a glob, so use a glob that matches only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        return reader.parquet(path)
