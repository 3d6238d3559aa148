"""Vertex partitioning for each pass of ``compute_core_numbers``.

A *band* is a narrow range of core number upper bounds. A *block* is either a group of consecutive
bands that fit in one task, or a single oversized band that is *split* across tasks by hash.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from pith.plans.sizing import get_max_task_rows

# Bands are 5% wide, so there are fewer than 900 of them, and each bound up to 20 has its own band.
_BAND_EXPR = "int(20.5 * ln(core_number))"

_MIN_BLOCKS = 3


@dataclass
class _Block:
    lowest: int
    highest: int
    n_tasks: int

    def holds(self, bound_col: str) -> str:
        return f"{bound_col} >= {self.lowest} AND {bound_col} <= {self.highest}"


class Blocks:
    """Block layout for the active bands of a (degree, core_number, previous) table.

    A band is active if it may not have converged. ``before`` is the layout of the pass that updated
    ``previous`` to ``core_number``, if any.
    """

    def __init__(self, state: DataFrame, before: "Blocks | None"):
        max_task_rows = get_max_task_rows(state.sparkSession)
        hub_threshold = max(1, max_task_rows // 2)
        bands = _summarise_bands(state, hub_threshold)
        active_bands = bands if before is None else before._disturbed(bands)
        self._blocks = _pack_bands(bands, set(active_bands), max_task_rows)

        self.is_hub = col("degree") > hub_threshold
        self.n_tasks = sum(block.n_tasks for block in self._blocks)
        self.n_vertices = sum(band.n_vertices for band in active_bands)
        self.n_hubs = sum(band.n_hubs for band in active_bands)
        self.n_in_split_bands = sum(
            band.n_vertices for band in active_bands if band.load > max_task_rows
        )
        self.top_at_rest = bands[:1] != active_bands[:1]

    def __len__(self) -> int:
        return len(self._blocks)

    def in_split_band(self, bound_col: str) -> Column:
        """Return a predicate that is true when ``bound_col`` falls in a split band."""
        conditions = [
            block.holds(bound_col) for block in self._blocks if block.n_tasks > 1
        ]
        return expr(" OR ".join(conditions) or "false")

    def task_of(self, vertex_col: str, bound_col: str) -> Column:
        """Return a vertex's task id, or null if its band is inactive. Unsplit blocks come first."""
        cases, offset = [], 0
        for block in sorted(self._blocks, key=lambda block: block.n_tasks):
            task_expr = f"{offset} + pmod(xxhash64({vertex_col}), {block.n_tasks})"
            cases.append(f"WHEN {block.holds(bound_col)} THEN {task_expr}")
            offset += block.n_tasks
        return expr(f"int(CASE {' '.join(reversed(cases))} END)")

    def _disturbed(self, updated_bands: list[Row]) -> list[Row]:
        """Return the bands that a bound dropped into or through without their task seeing it."""
        stale_ranges = []
        for band in updated_bands:
            if band.moved_from is not None:
                source_block = next(
                    block for block in self._blocks if block.lowest <= band.moved_from
                )
                range_end = (
                    source_block.lowest - 1
                    if source_block.n_tasks == 1
                    else source_block.highest
                )
                stale_ranges.append((band.moved_to, range_end))
        return [
            band
            for band in updated_bands
            if any(
                max(low, band.lowest) <= min(high, band.highest)
                for low, high in stale_ranges
            )
        ]


def _summarise_bands(state: DataFrame, hub_threshold: int) -> list[Row]:
    """Collect per-band statistics, highest first. Hub load is capped as hub arcs are pre-aggregated."""
    summary = state.groupBy(expr(_BAND_EXPR)).agg(
        expr("min(core_number) AS lowest"),
        expr("max(core_number) AS highest"),
        expr("count(*) AS n_vertices"),
        expr(f"count_if(degree > {hub_threshold}) AS n_hubs"),
        expr(f"sum(least(degree, {hub_threshold})) AS load"),
        expr("min(core_number) FILTER (WHERE core_number < previous) AS moved_to"),
        expr("max(previous) FILTER (WHERE core_number < previous) AS moved_from"),
    )
    return sorted(summary.collect(), key=lambda band: -band.lowest)


def _pack_bands(
    bands: list[Row], active_bands: set[Row], max_task_rows: int
) -> list[_Block]:
    """Greedily pack adjacent active bands into blocks, starting from the highest band."""
    capacity = min(max_task_rows, sum(band.load for band in bands) / _MIN_BLOCKS)
    blocks, remaining_capacity = [], 0
    for band, next_highest in zip(bands, [*(band.highest for band in bands[1:]), 0]):
        if band not in active_bands:
            remaining_capacity = 0
        elif band.load <= remaining_capacity:
            remaining_capacity -= band.load
            blocks[-1].lowest = next_highest + 1
        else:
            remaining_capacity = capacity - band.load
            blocks.append(
                _Block(
                    next_highest + 1, band.highest, math.ceil(band.load / max_task_rows)
                )
            )
    return blocks
