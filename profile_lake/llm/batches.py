"""Rows in and out of the Arrow batches that ``mapInArrow`` passes to a function."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

#: Rows turned into Python objects at a time: long texts are then few in memory.
SLICE = 128

#: Coders that this Python worker keeps from task to task, by what made them.
_kept: dict[tuple, object] = {}


def kept(make: Callable, *args: object) -> object:
    """``make(*args)``, made once in each Python worker and kept until a task of another kind calls :func:`free_kept`."""
    if (make, *args) not in _kept:
        _kept[make, *args] = make(*args)
    return _kept[make, *args]


def free_kept() -> None:
    """Give the memory of coders that earlier tasks left in this worker to the present one."""
    _kept.clear()


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, in order, as tuples."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            part = batch.slice(start, SLICE)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def row_mapper(
    step: Callable[[Iterator[tuple]], Iterable[tuple]], schema: pa.Schema, size: int = 2048
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` from ``step``, which gets a partition's rows and yields the new ones.

    At most ``size`` new rows are held before they leave as a batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in step(rows(batches)):
            held.append(row)
            if len(held) == size:
                yield _batch(held, schema)
                held = []
        if held:
            yield _batch(held, schema)

    return run


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*held, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)], schema=schema
    )
