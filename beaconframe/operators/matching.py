"""Greedy one-to-one nearest-neighbour matching on a score, without a cross join.

Units are ranked by score and split into equal-sized buckets, called levels. Each level is matched
closest pair first, deferring any pair that might have a closer match outside the level. Unmatched
units are re-bucketed with shifted boundaries until one side is exhausted.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from heapq import heappop, heappush
from itertools import accumulate, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from beaconframe.operators.running import with_global_rank
from beaconframe.runtime import create_local_df, materialize_as_table
from beaconframe.shipping import ship_package

UNITS_PER_LEVEL = 100_000


def with_pair_ids(
    units: DataFrame,
    id_col: str,
    side_col: str,
    score_col: str,
    level_units: int = UNITS_PER_LEVEL,
) -> DataFrame:
    """Add ``pair``, an ID shared by exactly one unit from each side, or null for unmatched units.

    Scores may have any scale and are never rounded. Every unit on the smaller side is matched, globally
    closest pairs first. ``level_units`` sets the task size and affects only how ties between equally
    close pairs are broken. Each pass collects at most three rows per ``level_units`` units to the driver.
    """
    if level_units < 2:
        raise ValueError("a level must have room for a pair")
    ship_package(units.sparkSession)
    # Break ties by hash to interleave the sides, so long runs of equal scores match within their levels.
    with_tiebreaker = units.withColumn("_lot", F.xxhash64(id_col))
    ranked = with_global_rank(with_tiebreaker, "_rank", [score_col, "_lot", id_col])
    with_side = ranked.withColumn("_side", F.when(F.col(side_col), 1).otherwise(0))
    unmatched, matched_dfs = (
        materialize_as_table(
            with_side.selectExpr("*", "_rank AS _place", "bigint(NULL) AS _pair")
        ),
        [],
    )

    # The loop terminates: the globally closest pair shares a level in one of any two consecutive passes.
    for shift in cycle((0, level_units // 2)):
        bucketed = unmatched.withColumn(
            "_level", F.expr(f"(_place + {shift}) div {level_units}")
        )
        score_ranges = (
            bucketed.groupBy("_level", "_side")
            .agg(F.min(score_col), F.max(score_col))
            .collect()
        )
        if len({row["_side"] for row in score_ranges}) < 2:
            break
        pass_result = materialize_as_table(
            _match_levels(bucketed, score_col, score_ranges)
        )
        matched_dfs.append(pass_result.filter(F.isnotnull("_pair")))
        unmatched = _to_global_positions(pass_result.filter(F.isnull("_pair")))
    result_dfs = (
        df.select(*units.columns, F.col("_pair").alias("pair"))
        for df in (*matched_dfs, unmatched)
    )
    return reduce(lambda acc, df: acc.union(df), result_dfs)


def _match_closest_first(
    scores: Sequence[float], sides: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield matched ``(lower, higher)`` index pairs for units sorted by score.

    The closest two units from opposite sides are always adjacent among the unmatched units.
    """
    count, heap = len(scores), []
    is_unmatched = [True] * count
    prev_index = list(range(-1, count + 1))
    next_index = list(range(1, count + 3))

    def push_candidate(lower: int, higher: int) -> None:
        if lower >= 0 and higher < count and sides[lower] != sides[higher]:
            heappush(heap, (scores[higher] - scores[lower], lower, higher))

    for index in range(count):
        push_candidate(index, index + 1)
    while heap:
        _, lower, higher = heappop(heap)
        if is_unmatched[lower] and is_unmatched[higher]:
            yield lower, higher
            is_unmatched[lower] = is_unmatched[higher] = False
            lower, higher = prev_index[lower], next_index[higher]
            next_index[lower], prev_index[higher] = higher, lower
            push_candidate(lower, higher)


def _match_levels(
    units: DataFrame, score_col: str, score_ranges: Sequence[Row]
) -> DataFrame:
    """Match units within each level. ``score_ranges`` holds the min and max score per level and side."""
    nearest_above = np.full((max(row["_level"] for row in score_ranges) + 3, 2), np.inf)
    nearest_below = -nearest_above
    for level, side, min_score, max_score in score_ranges:
        nearest_above[level + 1, side], nearest_below[level + 1, side] = (
            min_score,
            max_score,
        )
    nearest_below, nearest_above = (
        np.fmax.accumulate(nearest_below)[:-2],
        np.fmin.accumulate(nearest_above[::-1])[::-1][2:],
    )

    def match_group(table: pa.Table) -> pa.Table:
        level = table["_level"][0].as_py()
        return _match_level(
            table,
            score_col,
            nearest_below[level].tolist(),
            nearest_above[level].tolist(),
        )

    return units.groupBy("_level").applyInArrow(match_group, units.schema.toNullable())


def _match_level(
    units: pa.Table,
    score_col: str,
    nearest_below: list[float],
    nearest_above: list[float],
) -> pa.Table:
    """Set ``_pair`` to the rank of each pair's lower unit, and index unmatched units by score in ``_place``.

    ``nearest_below`` and ``nearest_above`` hold, per side, the nearest score of a unit not resolved in this level.
    A pair is deferred if such a unit might be closer to either member; both then count as unresolved too.
    """
    units = units.sort_by("_rank")
    ranks = units["_rank"].to_numpy()
    pair_ids = np.full(len(units), -1)
    scores = units[score_col].to_numpy().astype(float).tolist()
    sides = units["_side"].to_pylist()
    for lower, higher in _match_closest_first(scores, sides):
        distance = scores[higher] - scores[lower]
        if scores[lower] - nearest_below[sides[higher]] < distance:
            for index in (lower, higher):
                nearest_below[sides[index]] = max(
                    nearest_below[sides[index]], scores[index]
                )
        elif nearest_above[sides[lower]] - scores[higher] < distance:
            for index in (lower, higher):
                nearest_above[sides[index]] = min(
                    nearest_above[sides[index]], scores[index]
                )
        else:
            pair_ids[lower] = pair_ids[higher] = ranks[lower]
    is_unmatched = pair_ids < 0
    units = units.drop_columns(["_place", "_pair"]).append_column(
        "_place", pa.array(np.cumsum(is_unmatched) - 1)
    )
    return units.append_column("_pair", pa.array(pair_ids, mask=is_unmatched))


def _to_global_positions(unmatched: DataFrame) -> DataFrame:
    """Convert positions within each level to global positions."""
    counts = dict(sorted(unmatched.groupBy("_level").count().collect()))
    offsets = list(zip(counts, accumulate(counts.values(), initial=0)))
    offsets_df = create_local_df(
        unmatched.sparkSession, offsets, "_level bigint, _start bigint"
    )
    return (
        unmatched.join(F.broadcast(offsets_df), "_level")
        .withColumn("_place", F.expr("_start + _place"))
        .drop("_start")
    )
