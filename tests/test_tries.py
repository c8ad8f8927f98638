"""Test that a hop selects the first open slot in its probe sequence and then stops probing."""

from decoytrail.frames import create_local_df
from decoytrail.operators import tries
from tests.support import collect_sorted_rows

N_SLOTS, WALK_ID, SEED = 40, 7, 3


def test_probing_stops_at_first_open_slot(spark, monkeypatch):
    rows, original_slot_tried = [], tries.slot_tried
    for node in range(200):
        open_slot = node % N_SLOTS
        probe_slots = tries.generate_probe_slots(SEED, (node, 0, 1), N_SLOTS)
        last_probe = next(
            probe_index
            for probe_index, slot in enumerate(probe_slots)
            if slot == open_slot
        )
        rows.append(
            (
                node,
                last_probe,
                [WALK_ID - (slot != open_slot) for slot in range(N_SLOTS)],
            )
        )
    candidates_df = create_local_df(
        spark, rows, "node BIGINT, last_try BIGINT, claims ARRAY<BIGINT>"
    ).selectExpr(
        "*",
        *(f"{WALK_ID}L AS {name}" for name in ("walk_id", "own_claim", "open_until")),
        f"{N_SLOTS}L AS n_slots",
        "0L AS n_free",
        f"sequence(0L, {N_SLOTS - 1}L) AS dsts",
        "array(-1L) AS path",
    )
    checked_probe_template = "IF(try_no > last_try, raise_error('drawn in vain'), {})"
    monkeypatch.setattr(
        tries,
        "slot_tried",
        lambda *args: checked_probe_template.format(original_slot_tried(*args)),
    )
    hops_df = candidates_df.selectExpr(
        "node", f"{tries.build_next_hop_sql(SEED, ())} AS next"
    )
    assert collect_sorted_rows(hops_df) == [
        (node, node % N_SLOTS) for node in range(200)
    ]
