"""Deterministic random draws as SQL expressions, with Python equivalents for use inside tasks.

A draw is a hash of the seed, a salt and integer keys. Unlike ``rand``, it is stable across input order, partitioning
and task retries.
"""

from xxhash import xxh64_intdigest

# Spark's xxhash64 starts from this seed and uses the running hash as the seed for each subsequent argument.
INITIAL_HASH_SEED = 42


def draw(seed: int, salt: str, *keys: str) -> str:
    """Return SQL for a uniform 64-bit integer. Draws that differ in ``salt`` or any of ``keys`` are independent."""
    return f"xxhash64({seed}L, '{salt}', {', '.join(f'bigint({key})' for key in keys)})"


def draw_value(seed: int, salt: str, *keys: int) -> int:
    """Compute the result of ``draw`` in Python."""
    return extend_draw(
        xxh64_intdigest(salt, extend_draw(INITIAL_HASH_SEED, seed) % 2**64), *keys
    )


def extend_draw(hash_value: int, *keys: int) -> int:
    """Update a draw's hash as if ``keys`` had been appended to its original keys."""
    for key in keys:
        hash_value = xxh64_intdigest(
            key.to_bytes(8, "little", signed=True), hash_value % 2**64
        )
    return (hash_value + 2**63) % 2**64 - 2**63


def uniform(hash_expr: str) -> str:
    """Return SQL that maps a draw to a double in the open interval (0, 1)."""
    return f"((shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2.0**52}D)"


def uniform_value(hash_value: int) -> float:
    """Compute the result of ``uniform`` in Python."""
    return ((hash_value % 2**64 >> 12) + 0.5) / 2.0**52
