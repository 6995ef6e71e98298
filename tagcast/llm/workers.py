"""Objects that Python workers keep from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from typing import Any


def kept_by_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object made for this key in this process, made now if there is none.

    Functions of this package reach the workers anew with every task, and their
    modules with them, so a cache in a module would be empty each time.
    """
    kept = sys.__dict__.setdefault("_kept_by_worker", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]
