"""The one large table that a Python worker keeps from task to task.

Spark gives a worker to job after job.  A table kept for one kind of work, such as the encodings
of a million words, would otherwise stay beside all that the next kind needs.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def keep[T](key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` made for ``key`` in this process, made anew if something else was kept since."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Drops what is kept; called by work that has no use for it."""
    if _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
