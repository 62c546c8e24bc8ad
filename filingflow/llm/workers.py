"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Tool = TypeVar("Tool")
_HELD: dict[str, object] = {}


def held(name: str, make: Callable[[], Tool]) -> Tool:
    """The tool of this name, made once per worker.

    Workers outlive a stage.  Each holds one tool at a time, so the tables of
    operators that run one after the other do not add up in memory.
    """
    if name not in _HELD:
        _HELD.clear()
        _HELD[name] = make()
    return _HELD[name]
