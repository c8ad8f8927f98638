"""Publish the walk results for a single network."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import run_concurrently
from decoytrail.operators.coverage import WalkResults
from decoytrail.operators.report import REPORT_LAYOUT, Layout, render_report_lines
from decoytrail.settings import AuditSettings
from decoytrail.storage.tables import write_table
from decoytrail.storage.text_files import write_text_files


def publish_report(
    results: WalkResults,
    valuable_ids: DataFrame,
    output: str,
    settings: AuditSettings,
    layout: Layout = REPORT_LAYOUT,
) -> str:
    """Write the text report and the ``valuable_ids``, ``successful_ids`` and ``failed_ids`` tables to ``output``.

    Output from a previous run is overwritten, and a failed write raises an error. Return the path of the text report.
    """
    id_tables = {
        "valuable_ids": valuable_ids,
        "successful_ids": results.reached.filter("outcome = 'success'").selectExpr(
            "node_id AS id"
        ),
        "failed_ids": results.reached.filter("outcome = 'failed'").selectExpr(
            "node_id AS id"
        ),
    }
    lines = render_report_lines(
        results, valuable_ids, settings.coverage, layout
    ).withColumn("file", F.lit(settings.report_name))
    run_concurrently(
        valuable_ids.sparkSession,
        partial(write_text_files, lines, output),
        *(
            partial(write_table, ids, output, name, replace=True)
            for name, ids in id_tables.items()
        ),
    )
    return f"{output}/{settings.report_name}"
