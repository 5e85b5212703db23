"""Submitting independent Spark jobs side by side.

Jobs over different sources share nothing, so their Spark jobs can run at
the same time; the scheduler interleaves their tasks and small sources no
longer leave most of the cluster idle while they wait for each other.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterable, TypeVar

T = TypeVar("T")
R = TypeVar("R")


def run_each(fn: Callable[[T], R], items: Iterable[T], max_workers: int = 4) -> list[R]:
    """Apply ``fn`` to every item in its own driver thread; results keep item order."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))
