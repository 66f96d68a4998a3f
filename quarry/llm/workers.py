"""What a Python worker keeps from one task to the next: one thing at a time.

Encoders and taggers remember the words that they have met, which takes memory. A worker serves all
steps of a job, so whatever the last step kept is dropped as soon as another step needs a worker.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import pyarrow as pa

_KEPT: dict[Hashable, Any] = {}


def keep(key: Hashable, make: Callable[[], Any]) -> Any:
    """What this worker keeps under ``key``; made anew after anything else was kept."""
    if key not in _KEPT:
        let_go()
        _KEPT[key] = make()
    return _KEPT[key]


def let_go() -> None:
    """Drop what the worker keeps."""
    _KEPT.clear()


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that fewer texts are held as Python strings at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
