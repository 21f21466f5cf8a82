"""Best-fit decreasing bin packing on a length histogram, so the cost is independent of the number of pieces."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of `pieces` equal-length pieces, starting at `first_rank`, to consecutive windows.

    Each window receives `per_window` pieces and already contains `filled` tokens.
    """

    length: int
    first_rank: int
    pieces: int
    first_window: int
    per_window: int
    filled: int


class OpenWindows:
    """A segment tree of open windows with one leaf per remaining capacity. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._waiting: dict[int, deque[range]] = {}

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity of any open window that fits `length`, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def add(self, free_space: int, windows: range) -> None:
        if free_space and windows:
            self._waiting.setdefault(free_space, deque()).append(windows)
            self._update(free_space)

    def take(self, free_space: int, max_windows: int) -> range:
        """Remove and return up to `max_windows` consecutive windows with the given free space, in FIFO order."""
        windows = self._waiting[free_space].popleft()
        if windows[max_windows:]:
            self._waiting[free_space].appendleft(windows[max_windows:])
        self._update(free_space)
        return windows[:max_windows]

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._waiting[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for pieces ranked by descending length, equivalent to packing them one at a time.

    The best-fit window remains the best fit until the length no longer fits, so equal-length pieces are placed
    in bulk. Each length splits off at most two window ranges, and filling a range at least halves its free
    space. There are therefore only about `capacity * log(capacity)` placements.
    """
    open_windows = OpenWindows(capacity)
    num_windows = 0
    rank = 0
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            free_space = open_windows.tightest(length) or capacity
            per_window = min(free_space // length, remaining)
            if free_space == capacity:
                windows = range(num_windows, num_windows + remaining // per_window)
                num_windows = windows.stop
            else:
                windows = open_windows.take(free_space, remaining // per_window)
            num_pieces = len(windows) * per_window
            yield Placement(
                length,
                rank,
                num_pieces,
                windows.start,
                per_window,
                capacity - free_space,
            )
            open_windows.add(free_space - per_window * length, windows)
            rank = rank + num_pieces
            remaining = remaining - num_pieces
