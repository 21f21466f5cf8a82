"""An indexable skip list (Pugh, "A Skip List Cookbook", 1990) over text units, with vectorized lookup by rank."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_PROMOTION_FACTOR = 8


class Level(NamedTuple):
    """Link i spans `units[i]` units totalling `chars[i]` code points, and starts at link `below[i]` one level down."""

    units: np.ndarray
    chars: np.ndarray
    below: np.ndarray | None


class SkipList:
    """A skip list of units with the given code point widths. The seed affects node promotion, but not results."""

    def __init__(self, widths: np.ndarray, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        # Append a sentinel unit so that searches cannot run past the end of a level.
        self.lanes = [
            Level(
                np.ones(len(widths) + 1, np.int64),
                np.append(widths, 0).astype(np.int64),
                None,
            )
        ]
        while len((level := self.lanes[-1]).units) > 1:
            is_promoted = (
                rng.integers(_PROMOTION_FACTOR, size=len(level.units), dtype=np.uint8)
                == 0
            )
            is_promoted[0] = True
            starts = np.flatnonzero(is_promoted)
            self.lanes.append(
                Level(
                    np.add.reduceat(level.units, starts),
                    np.add.reduceat(level.chars, starts),
                    starts,
                )
            )

    def chars_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first `rank` units, for each rank.

        The search follows each level until the next link would overshoot, then descends.
        """
        links, units, chars = (np.zeros(len(ranks), np.int64) for _ in range(3))
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(
                active := active[
                    units[active] + level.units[links[active]] <= ranks[active]
                ]
            ):
                units[active] += level.units[links[active]]
                chars[active] += level.chars[links[active]]
                links[active] += 1
            if level.below is not None:
                links = level.below[links]
        return chars
