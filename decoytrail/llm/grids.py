"""Tiled pairwise comparison: split groups of any size into bounded sets of rows, each compared within one task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from decoytrail.frames import aggregate
from decoytrail.operators.joins import skew_safe_join


def tile_key_sql(*key_exprs: str) -> str:
    """Return the SQL expression for the ``tile`` column, a 16-byte hash of the values of ``key_exprs``."""
    return f"unhex(md5(concat_ws(',', {', '.join(key_exprs)}))) AS tile"


def assign_pairwise_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Replicate each ``group``'s rows into tiles so that every pair is compared exactly once, unless both are passive.

    ``members`` must also have a random integer ``draw``, a ``load`` and ``is_passive``. Rows are bucketed into blocks
    with a total load of about ``capacity``, with active rows in the first blocks. Each active block forms a tile with
    itself and with every later block. Within a tile, ``on_left`` rows should be compared with ``on_right`` rows.
    """
    group_stats = aggregate(
        members,
        ["group"],
        n_active=f"ceil(sum(IF(is_passive, 0, load)) / {capacity})",
        n_passive=f"ceil(sum(IF(is_passive, load, 0)) / {capacity})",
        n_members="count(*)",
    )
    return (
        skew_safe_join(
            members, group_stats.filter("n_active > 0 AND n_members > 1"), ["group"]
        )
        .selectExpr(
            "*",
            "IF(is_passive, n_active + pmod(draw, n_passive), pmod(draw, n_active)) AS own",
        )
        .selectExpr(
            "*",
            "explode(sequence(0L, IF(is_passive, n_active, n_active + n_passive) - 1)) AS other",
        )
        .selectExpr(
            *members.columns,
            tile_key_sql("group", "least(own, other)", "greatest(own, other)"),
            "own <= other AS on_left",
            "own >= other AS on_right",
        )
    )


def apply_per_tile(
    members: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``tile``. Tiles are streamed within a task, so small tiles add little overhead."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile_runs in groupby(_iter_tile_runs(batches), itemgetter(0)):
            if (
                result := func(pa.concat_batches([rows for _, rows in tile_runs]))
            ).num_rows:
                yield result

    return (
        members.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def _iter_tile_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["tile"])
        for tile, (start, end) in zip(
            runs.values.to_pylist(),
            pairwise([0, *runs.run_ends.to_pylist()]),
            strict=True,
        ):
            yield tile, batch[start:end]
