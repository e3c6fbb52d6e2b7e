"""What a Python worker keeps from one task to the next.

Spark hands the same few workers to one job after the other. What an operator
keeps there would stay beside the memory that all later operators need.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa

_held: dict[Any, Any] = {}


def kept(make: Callable[[str], Any], path: str) -> Any:
    """``make(path)``, made once for all tasks that ask for it in a row; anything else kept goes."""
    if (make, path) not in _held:
        forget()
        _held[make, path] = make(path)
    return _held[make, path]


def forget() -> None:
    """Drop what tasks of other operators have left."""
    if _held:
        _held.clear()
        pa.default_memory_pool().release_unused()
