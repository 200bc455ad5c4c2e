"""Relational building blocks shared by several analyses."""

from faceoff.operators.dedup import latest_per_key, split_repeated
from faceoff.operators.joins import bounded_broadcast
from faceoff.operators.running import longest_run, running_totals, with_trailing_sum
from faceoff.operators.sides import team_sides

__all__ = [
    "bounded_broadcast",
    "latest_per_key",
    "longest_run",
    "running_totals",
    "split_repeated",
    "team_sides",
    "with_trailing_sum",
]
