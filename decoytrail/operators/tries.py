"""Next-hop selection for covering walks by rejection sampling. The same rule applies at every node degree.

A node's edges are indexed from 0, with edges to unmatched nodes first; these indices are its *slots*. A walk probes a
deterministic random sequence of slots and takes the first open one. This samples uniformly from the open edges, and the
result changes only if that edge closes or a slot probed earlier opens. Once all edges to matched nodes are closed, only
the remaining slots are probed.

Only one walk ever leaves a matched node, so its probe sequence can be keyed by node and visit number. A walk that
claims such a node from a later walk then follows the same path, which limits the effect on other walks. At an
unmatched node, which many walks may cross, the sequence is also keyed by walk.
"""

from collections.abc import Iterator, Sequence
from itertools import count

from decoytrail.functions.draws import draw, draw_value, extend_draw

# Number of times the node occurs in the path, and the visit number for a walk now arriving at it.
N_VISITS = "size(path) - size(array_remove(path, node))"
VISIT_NO = f"{N_VISITS} + 1"

# With this many probes per slot, the probability of missing an open slot is below 1e-27.
TRIES_PER_SLOT = 64


def slot_tried(
    seed: int, by: Sequence[str], node: str, visit_no: str, n_candidates: str
) -> str:
    """Build SQL for the slot of probe ``try_no`` of walk ``walk_id``. ``own_claim`` is null at an unmatched node."""
    draw_sql = draw(
        seed, "try", *by, node, "IF(own_claim IS NULL, walk_id, 0)", visit_no, "try_no"
    )
    return f"pmod({draw_sql}, {n_candidates})"


def generate_probe_slots(
    seed: int, draw_keys: Sequence[int], n_candidates: int
) -> Iterator[int]:
    """Generate the same slots as ``slot_tried``. ``draw_keys`` is (network, node, walk id or 0, visit number)."""
    sequence_seed = draw_value(seed, "try", *draw_keys)
    return (extend_draw(sequence_seed, try_no) % n_candidates for try_no in count())


def build_next_hop_sql(seed: int, by: Sequence[str]) -> str:
    """Build SQL for the next node of walk ``walk_id``, which reached ``node`` via ``path``; null if no edge is open.

    The node has ``n_slots`` edges, the first ``n_free`` of them to unmatched nodes. The arrays ``dsts`` and ``claims``
    hold each slot's destination and the last walk it is open to. ``open_until`` is the last walk to which any matched
    destination is open. Longer prefixes of the probe sequence are generated only if shorter ones find no open slot,
    and probing stops at the first open slot.
    """
    slot_sql = slot_tried(
        seed, by, "node", VISIT_NO, "IF(open_until >= walk_id, n_slots, n_free)"
    )
    first_open_sql = f"""aggregate(sequence(0L, last), int(NULL),
                          (slot, try_no) -> IF(claims[slot] >= walk_id, slot, int({slot_sql})),
                          slot -> IF(claims[slot] >= walk_id, slot, NULL))"""
    chosen_slot_sql = f"""aggregate(array(3L, 31L, 8 * n_slots, {TRIES_PER_SLOT} * n_slots), int(NULL),
                           (chosen, last) -> coalesce(chosen, {first_open_sql}))"""
    return f"IF(open_until >= walk_id OR n_free > 0L, dsts[{chosen_slot_sql}], NULL)"
