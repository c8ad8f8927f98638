"""Generate join keys such that similar sets are guaranteed to share at least one.

This is a prefix filter (Wang, Li and Feng, 2012). If a match can be missing at most ``m`` of a set's values, the two
largest shared values are among the set's ``m + 2`` largest, so pairs of those values serve as keys. Any fixed ordering
would be correct. Descending order needs no frequency statistics and avoids 0 and 1, which occur in nearly every set.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from decoytrail.schemas import ATTRIBUTES

# Keys that use values beyond a set's five largest are "deep". They are rarely needed and the least selective.
SHALLOW_PREFIX_LENGTH = 5

# The query side and the candidate side of a similarity search.
ASKING, PARTNER = 1, -1


@dataclass(frozen=True)
class PrefixKeys:
    """Generates the prefix filter join keys for one similarity search.

    Attributes:
        threshold: The similarity score that a match must strictly exceed.
        sizes: The possible set sizes. A narrower range requires fewer keys.
        by: Columns that identify independent networks.
    """

    threshold: float
    sizes: range = range(1, len(ATTRIBUTES) + 1)
    by: Sequence[str] = ()

    def added_to(self, sets: DataFrame, *sides: int) -> DataFrame:
        """Explode each row into one row per join ``key`` that its ``features`` generate for the given sides."""
        when_clauses = []
        for size in self.sizes:
            distinct_positions = dict.fromkeys(
                position for side in sides for position in self.places(size, side)
            )
            key_structs = (
                f"named_struct('lane', {lane}, 'i', {i}, 'j', {j})"
                for lane, i, j in distinct_positions
            )
            when_clauses.append(f"WHEN {size} THEN array({', '.join(key_structs)})")
        hash_args = ", ".join(
            [*self.by, "lane", "element_at(features, -i)", "element_at(features, -j)"]
        )
        exploded = sets.selectExpr(
            "*", f"inline(CASE size(features) {' '.join(when_clauses)} END)"
        )
        return exploded.selectExpr(*sets.columns, f"xxhash64({hash_args}) AS key")

    def places(self, size: int, side: int) -> list[tuple[int, int, int]]:
        """Return the keys for a set of ``size`` as ``(lane, i, j)``, for its ``i``-th and ``j``-th largest values.

        A lane is a key namespace: keys only match within the same lane. Shallow keys use lane 0. Each side has its own
        lane for deep keys, and the other side emits keys in that lane only for the set sizes that require it.
        """
        # Use single-value keys when one shared value can be enough for two different sets to match.
        key_width = 1 if 1 / max(self.sizes[0], 2) > self.threshold else 2
        prefix_length = (
            max(self._may_lack(size, other_size) for other_size in self.sizes)
            + key_width
        )
        positions = [
            (combo[0], combo[-1])
            for combo in combinations(
                range(1, min(prefix_length, size) + 1), min(key_width, size)
            )
        ]
        keys = [(0, i, j) for i, j in positions if j <= SHALLOW_PREFIX_LENGTH]
        keys += [(side, i, j) for i, j in positions if j > SHALLOW_PREFIX_LENGTH]
        if any(
            self._may_lack(other_size, size) + key_width > SHALLOW_PREFIX_LENGTH
            for other_size in self.sizes
        ):
            keys += [(-side, i, j) for i, j in positions]
        return keys

    def _may_lack(self, size: int, other_size: int) -> int:
        """Return the maximum number of a set's values that can be missing from a matching set of ``other_size``."""
        overlaps = range(1, min(size, other_size) + 1)
        return size - min(
            (k for k in overlaps if k / (size + other_size - k) > self.threshold),
            default=size,
        )
