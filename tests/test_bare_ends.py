"""Tests that an import strips the node attributes embedded in valid edges."""

from pyspark.sql import functions as F

from decoytrail.frames import union_by_name
from decoytrail.schemas import ATTRIBUTES
from decoytrail.sources import snapshots
from tests.support import make_edges_df, node, make_nodes_df


def test_strips_embedded_attributes_from_valid_edges_only(spark):
    records_df = snapshots.to_snapshot_records(
        make_nodes_df(spark, [node(1, 3), node(2, 4)]), make_edges_df(spark, [(1, 2)])
    )
    records_df = union_by_name(
        records_df, records_df.withColumn("kind", F.lit("unknown"))
    ).orderBy("kind", "node.id")
    expected = [row.asDict(recursive=True) for row in records_df.collect()]
    for endpoint in ("from_node", "to_node"):
        expected[0]["edge"][endpoint] |= dict.fromkeys(ATTRIBUTES)
    assert [
        row.asDict(recursive=True)
        for row in snapshots.strip_embedded_attributes(records_df).collect()
    ] == expected
