"""A directory of input tables with cached results of the named queries."""

from concurrent.futures import Future, ThreadPoolExecutor
from functools import cached_property

import pyarrow as pa
from pyspark.sql import SparkSession

from decoytrail.plans import matching_sql
from decoytrail.plans.catalog import get_named_queries
from tests import brute_force
from tests.support import connect_duckdb


class SampleDataset:
    """Runs each query at most once and exposes the tables as plain Python collections."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._folder = data_dir
        self._results: dict[str, Future] = {}
        self.database = connect_duckdb(data_dir)

    def run(self, names: list[str]) -> None:
        """Precompute query results concurrently, since small jobs leave most cores idle."""
        with ThreadPoolExecutor(4) as pool:
            self._results |= {
                name: pool.submit(self._result, name)
                for name in names
                if name not in self._results
            }

    def _result(self, name: str) -> pa.Table:
        return get_named_queries()[name](self._spark, self._folder).toArrow()

    def __getitem__(self, name: str) -> pa.Table:
        self.run([name])
        return self._results[name].result()

    def records(self, name: str) -> list[dict]:
        """Return the result rows of a named query as dicts."""
        return self[name].to_pylist()

    def sql(self, query: str) -> list[tuple]:
        """Run a DuckDB query against the input tables and return its rows."""
        return self.database.sql(query).fetchall()

    def ids(self, query: str) -> set[int]:
        """Return the distinct values of a single-column query."""
        return {value for (value,) in self.sql(query)}

    @cached_property
    def edges(self) -> list[tuple[int, int]]:
        """The observed edges as ``(src, dst)`` pairs."""
        return self.sql("SELECT src, dst FROM observed_edges")

    @cached_property
    def neighbors(self) -> dict[int, list[int]]:
        """The adjacency lists of the observed graph."""
        return brute_force.build_adjacency_lists(self.edges)

    @cached_property
    def nodes(self) -> set[int]:
        """The observed node ids."""
        return self.ids("SELECT id FROM observed_nodes")

    @cached_property
    def vertices(self) -> set[int]:
        """The union of the observed node ids and edge endpoints."""
        return self.nodes.union(*self.edges)

    @cached_property
    def valuable(self) -> set[int]:
        """The ids of the observed nodes that are flagged as valuable."""
        return self.ids("SELECT id FROM observed_nodes WHERE valuable_data")

    @cached_property
    def pairs(self) -> list[tuple[int, int, float]]:
        """All pairs returned by the similarity join."""
        return self.sql(matching_sql.SIMILARITY_JOIN)

    @cached_property
    def outcomes(self) -> dict[int, str]:
        """The match outcome of each matched node, keyed by observed id."""
        return dict(
            self.sql(f"SELECT obs_id, outcome FROM ({matching_sql.CLASSIFY_MATCHES})")
        )
