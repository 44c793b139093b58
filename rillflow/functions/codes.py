"""Flow-direction encodings and neighbour orders.

Directions are stored as 1..8 codes, anticlockwise from east, with ``y``
growing southward.  Delivered rasters use power-of-two codes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Power-of-two direction code -> 1..8 code (E, NE, N, NW, W, SW, S, SE).
POW2_TO_CODE = {1: 1, 128: 2, 64: 3, 32: 4, 16: 5, 8: 6, 4: 7, 2: 8}

# Raw codes of terminal cells: coastal mouth, inland sink (signed -1), nodata (signed -9).
TERMINAL_KIND = {0: "mouth", 255: "sink", 247: "nodata"}

# (dx, dy) of each 1..8 code, y southward.
CODE_OFFSETS = {1: (1, 0), 2: (1, -1), 3: (0, -1), 4: (-1, -1), 5: (-1, 0), 6: (-1, 1), 7: (0, 1), 8: (1, 1)}

# Neighbour order 1..8: NW, N, NE, W, E, SW, S, SE as (dx, dy).
NEIGHBOUR_OFFSETS = [(-1, -1), (0, -1), (1, -1), (-1, 0), (1, 0), (-1, 1), (0, 1), (1, 1)]

SQRT2 = math.sqrt(2.0)


def _lit_map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def recode_direction(raw: Column) -> Column:
    """Power-of-two code to 1..8; every other value gives NULL."""
    return F.try_element_at(_lit_map(POW2_TO_CODE), raw).cast("int")


def terminal_kind(raw: Column, code: Column) -> Column:
    """'mouth', 'sink' or, for any other code and NULL, 'nodata'; NULL when a direction is set."""
    return F.when(code.isNull(), F.coalesce(F.try_element_at(_lit_map(TERMINAL_KIND), raw), F.lit("nodata")))


def code_dx(code: Column) -> Column:
    return F.try_element_at(_lit_map({k: v[0] for k, v in CODE_OFFSETS.items()}), code).cast("long")


def code_dy(code: Column) -> Column:
    return F.try_element_at(_lit_map({k: v[1] for k, v in CODE_OFFSETS.items()}), code).cast("long")


def code_between(dx: Column, dy: Column) -> Column:
    """Code of the single step by (dx, dy); NULL when that is no step to a neighbour."""
    steps = _lit_map({f"{x},{y}": code for code, (x, y) in CODE_OFFSETS.items()})
    return F.try_element_at(steps, F.concat_ws(",", dx, dy)).cast("int")


def raw_direction(code: Column) -> Column:
    """1..8 code to the power-of-two code of delivered rasters."""
    return F.try_element_at(_lit_map({v: k for k, v in POW2_TO_CODE.items()}), code).cast("int")


def step_length(code: Column) -> Column:
    """1 for side steps (odd codes), sqrt(2) for corner steps."""
    return F.when(code.isNull(), None).when(code % 2 == 1, F.lit(1.0)).otherwise(F.lit(SQRT2))


def neighbour_offsets() -> Column:
    """Literal array of the eight neighbours as struct(nb_order, dx, dy, code).

    ``code`` is the 1..8 direction code pointing from a cell to that neighbour.
    """
    inv = {v: k for k, v in CODE_OFFSETS.items()}
    return F.array(*[
        F.struct(F.lit(i + 1).alias("nb_order"), F.lit(dx).cast("long").alias("dx"),
                 F.lit(dy).cast("long").alias("dy"), F.lit(inv[(dx, dy)]).alias("code"))
        for i, (dx, dy) in enumerate(NEIGHBOUR_OFFSETS)
    ])
