"""Memory of Python workers, which live on from task to task and from stage to stage."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator

import pyarrow as pa
from pyspark import TaskContext

Batches = Iterator[pa.RecordBatch]

#: What this worker keeps for further tasks of one stage.
_kept: dict[Hashable, object] = {}
_stage: int | None = None


def _enter_stage() -> None:
    global _stage
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if stage != _stage:
        _kept.clear()
        _stage = stage


def kept_for_stage(key: Hashable, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once for all tasks that this worker runs of the present stage."""
    _enter_stage()
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def released(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``work``, a function for mapInArrow, that drops what earlier stages kept and in the end hands free memory back to the system.

    Otherwise allocators keep it, and the next stage starts with what the largest one before it took.
    """

    def run(batches: Batches) -> Batches:
        _enter_stage()
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
            if trim:
                trim(0)

    return run
