"""Roots, depths and subtree sizes of a forest, given as one row ``(id, parent)`` for each vertex that has a parent.

Both operators use pointer jumping, so a tree of depth ``d`` takes about ``log2(d)`` iterations.
"""

from pyspark.sql import DataFrame

from decoytrail.frames import aggregate, union_by_name
from decoytrail.operators.joins import skew_safe_join
from decoytrail.storage.scratch import StagedTable, tidy


@tidy
def roots(parents: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for each row of ``parents``."""
    pointers = StagedTable(
        parents.selectExpr("id", "parent AS root", "true AS has_moved"),
        n_moved="count(*)",
    )
    while pointers["n_moved"]:
        next_pointers = pointers.rows.selectExpr("id AS root", "root AS further")
        advanced = skew_safe_join(
            pointers.rows.filter("has_moved"), next_pointers, ["root"], "left"
        ).selectExpr(
            "id", "coalesce(further, root) AS root", "further IS NOT NULL AS has_moved"
        )
        pointers = StagedTable(
            union_by_name(advanced, pointers.rows.filter("NOT has_moved")),
            n_moved="count_if(has_moved)",
        )
    return pointers.rows.select("id", "root")


@tidy
def tree_sizes(parents: DataFrame) -> DataFrame:
    """Return ``(id, n_above, n_below)``, the ancestor and descendant counts of each vertex that has either.

    After ``k`` iterations a vertex points to its ancestor ``2 ** k`` levels up, if any, and has counted the vertices of
    its subtree that are fewer than ``2 ** k`` levels down. The next iteration adds this count to that ancestor's, and
    adds the ancestor's ``n_above`` to the vertex's own.
    """
    endpoints = parents.selectExpr("stack(2, id, parent, parent, NULL) AS (id, jump)")
    initial_state = aggregate(
        endpoints, ["id"], jump="max(jump)", n_above="count(jump)", n_within="max(1L)"
    )
    state = StagedTable(initial_state, n_jumping="count(jump)")
    while state["n_jumping"]:
        active = state.rows.filter("jump IS NOT NULL")
        ancestors = state.rows.selectExpr("id AS jump", "jump AS further", "n_above")
        messages = union_by_name(
            state.rows.drop("jump"),
            active.selectExpr("jump AS id", "n_within"),
            skew_safe_join(active.select("id", "jump"), ancestors, ["jump"]).selectExpr(
                "id", "further", "n_above"
            ),
        )
        next_state = aggregate(
            messages,
            ["id"],
            jump="max(further)",
            n_above="sum(n_above)",
            n_within="sum(n_within)",
        )
        state = StagedTable(next_state, n_jumping="count(jump)")
    return state.rows.selectExpr("id", "n_above", "n_within - 1 AS n_below")
