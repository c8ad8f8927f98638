"""Explicit input schemas. Schema inference is never used."""

INTEGER_ATTRIBUTES = (
    "children",
    "props",
    "current_depth",
    "prop_value_range",
    "max_depth",
    "max_branching_factor",
    "max_properties",
)
ATTRIBUTES = (*INTEGER_ATTRIBUTES, "stored_value", "valuable_data")
NODE_TYPES = {
    "id": "BIGINT",
    **dict.fromkeys(INTEGER_ATTRIBUTES, "INT"),
    "stored_value": "DOUBLE",
    "valuable_data": "BOOLEAN",
}
NODE_COLUMNS = tuple(NODE_TYPES)

# from_id and to_id are slot numbers of the action, not node ids.
EDGE_PAYLOAD_COLUMNS = ("action_type", "from_id", "to_id", "resulting_value", "cost")

CHANGE_TYPES = ("added", "modified", "removed")

# Key that identifies each small network (site). Node ids are only meaningful within a site.
SITE_KEY = ["site_id"]

NODES_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in NODE_TYPES.items()
)
EDGES_SCHEMA = "src BIGINT, dst BIGINT, action_type INT, from_id INT, to_id INT, resulting_value INT, cost DOUBLE"
NODE_CHANGES_SCHEMA = "change STRING, node_id BIGINT, anchor_id BIGINT"
EDGE_CHANGES_SCHEMA = "change STRING, src BIGINT, dst BIGINT"
WALK_STEPS_SCHEMA = (
    "walk_id BIGINT, step INT, node_id BIGINT, seen_at TIMESTAMP, logged_at TIMESTAMP"
)
NODE_LINES_SCHEMA = "line_id BIGINT, scanned_at TIMESTAMP, line STRING"
MANIFESTS_SCHEMA = "site_id BIGINT, file_name STRING, content STRING"
SNAPSHOT_RECORDS_SCHEMA = f"""
    record_id BIGINT, site_id BIGINT, snapshot STRING, kind STRING, node STRUCT<{NODES_SCHEMA}>,
    edge STRUCT<action_type INT, from_node STRUCT<{NODES_SCHEMA}>, to_node STRUCT<{NODES_SCHEMA}>,
                from_id INT, to_id INT, resulting_value INT, cost DOUBLE>"""
