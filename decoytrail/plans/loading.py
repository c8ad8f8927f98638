"""Queries that read, validate and export raw snapshots, manifests and node lines."""

from pyspark.sql import DataFrame, SparkSession

from decoytrail.jobs import loading, sites
from decoytrail.sources import manifests, node_lines, snapshots
from decoytrail.sources.tables import InputTables
from decoytrail.storage.scratch import new_scratch_path, tidy


def read_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split raw snapshot records into node, edge and quarantine tables, and return the nodes."""
    records = InputTables(spark, data_dir)["site_snapshots"]
    nodes, _ = loading.load_snapshots(
        records, output or new_scratch_path(spark, "graph")
    )
    return nodes


def edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw edge records to directed pairs with their payload."""
    return snapshots.extract_edges(InputTables(spark, data_dir)["site_snapshots"])


def embedded_node_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edge records whose embedded endpoints have no node record or conflict with it."""
    return snapshots.find_embedded_conflicts(
        InputTables(spark, data_dir)["site_snapshots"]
    )


def snapshot_json_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the snapshots as nested JSON Lines, read them back, and return control totals for the loaded records."""
    path = f"{output or new_scratch_path(spark, 'export')}/snapshots_json"
    snapshots.export_records(
        InputTables(spark, data_dir)["site_snapshots"], path, "json"
    )
    return snapshots.compute_control_totals(snapshots.read_records(spark, path, "json"))


@tidy
def check_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's valid nodes and edges, and flag empty inputs without failing."""
    tables = InputTables(spark, data_dir)
    return sites.unpivot_inventory(
        sites.build_site_inventory(tables["site_snapshots"], tables["site_manifests"])
    )


def read_node_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the added, modified and removed nodes of every manifest."""
    return manifests.node_changes(InputTables(spark, data_dir)["site_manifests"])


def read_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the added, modified and removed edges of every manifest, with their line numbers."""
    changes = manifests.edge_changes(InputTables(spark, data_dir)["site_manifests"])
    return changes.select("site_id", "line_no", "file_name", "change", "src", "dst")


def parse_node_records(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse rescan lines into typed rows. Malformed lines are quarantined or, if ``strict``, fail the job."""
    lines = InputTables(spark, data_dir)["node_lines"]
    return loading.load_node_lines(
        lines, output or new_scratch_path(spark, "scans"), strict
    )


def format_node_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the observed nodes as text files in the node record format, and return the lines."""
    lines = node_lines.format_lines(InputTables(spark, data_dir)["observed_nodes"])
    lines.select("line").write.text(
        f"{output or new_scratch_path(spark, 'export')}/node_lines"
    )
    return lines
