"""Overwrite the rows for selected keys, such as feeds, without rewriting the rest.

Each run writes to the tables of an unused *slot*. A small directory table maps each key to its current ``slot``.
Replacing that table atomically switches all of the run's keys to the new data.
"""

from itertools import count

from wardflow.sources.warehouse import Warehouse


def get_used_slots(warehouse: Warehouse, directory_table: str) -> set[int]:
    """Return the slots referenced by ``directory_table``, one per run that is still the latest for some key."""
    if not warehouse.exists(directory_table):
        return set()
    return {
        row.slot
        for row in warehouse.read(directory_table).select("slot").distinct().collect()
    }


def find_first_free_slot(used_slots: set[int]) -> int:
    return next(slot for slot in count() if slot not in used_slots)
