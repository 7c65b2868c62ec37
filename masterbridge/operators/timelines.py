"""One state per day, from periods that may overlap.

On each day the period that started last holds. When it ends, an older one that
is still valid holds again. Of all periods of a key with the same first and last
day only the best is shuffled, so a key never has more rows than there are pairs
of days, however often it was delivered. Each task streams through its keys in
Arrow batches and holds only the periods that may still return.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from masterbridge.operators.ranking import best_per_key

# Stands for the last day of a period without end.
NEVER = 2 ** 31 - 1


def uncovered(periods: Iterator[tuple]) -> Iterator[tuple]:
    """Runs of days with one state: (key, first day, last day, state).

    `periods` are such tuples too, by key and first day; of two with the same first
    day the better one comes last."""
    waiting: list[tuple] = []  # (last day, state); the newest is on top and ends first
    key = run = None
    day = 0

    def until(end: int) -> Iterator[tuple]:
        """The states of the days from `day` to before `end`, equal neighbours as one run."""
        nonlocal run, day
        while waiting and day < end:
            last, state = waiting[-1]
            stop = min(last, end - 1)
            if stop >= day:
                if run and run[3] == state and run[2] == day - 1:
                    run = (key, run[1], stop, state)
                else:
                    if run:
                        yield run
                    run = (key, day, stop, state)
                day = stop + 1
            if last < end:
                waiting.pop()

    for of, first, last, state in periods:
        if of != key:
            yield from until(NEVER + 1)
            if run:
                yield run
            key, run = of, None
            waiting.clear()
        yield from until(first)
        day = first
        while waiting and waiting[-1][0] <= last:
            waiting.pop()
        waiting.append((last, state))
    yield from until(NEVER + 1)
    if run:
        yield run


def one_state_per_day(periods: DataFrame, keys: list[str], start: str, end: str, states: list[str], order: Column) -> DataFrame:
    """`keys`, `valid_from`, `valid_to` (NULL: never ends) and `states`, the columns that hold in that time.

    `start` and `end` are dates, both included; a NULL `end` is open, and a period
    without start or that ends before it is never valid. `order` (a sort_key struct)
    is least for the best of several periods with the same start. Days without a
    valid period stay gaps."""
    days = periods.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start)))).select(
        *keys, F.unix_date(start).alias("_first"), F.coalesce(F.unix_date(end), F.lit(NEVER)).alias("_last"), *states, order.alias("_order"))
    best = best_per_key(days, [*keys, "_first", "_last"], F.col("_order"))
    ordered = best.repartition(*keys).sortWithinPartitions(*keys, "_first", F.desc("_order")).drop("_order")
    columns = [*keys, "_first", "_last", *states]
    schema = ordered.select(*columns).schema
    types = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(keys)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for row in zip(*(batch[c].to_pylist() for c in columns), strict=True):
                    yield row[:n], row[n], row[n + 1], row[n + 2:]

        found: list[tuple] = []

        def batch() -> pa.RecordBatch:
            values = zip(*found, strict=True)
            out = pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], columns)
            found.clear()
            return out

        for key, first, last, state in uncovered(rows()):
            found.append((*key, first, last, *state))
            if len(found) == 10_000:
                yield batch()
        if found:
            yield batch()

    return ordered.mapInArrow(run, schema).select(
        *keys, F.date_from_unix_date("_first").alias("valid_from"),
        F.when(F.col("_last") < NEVER, F.date_from_unix_date("_last")).alias("valid_to"), *states)
