"""Check suites: many checks, one scan per table, one result row per check.

Checks that read the same DataFrame are fused into one aggregate, and its
distinct counts into another: rows are turned into (check, value) pairs of the
values to count, so no row is copied per count. Each check is analysed on its
own first, so a check that cannot run (a missing column or table, say) gets
status 'error' while the rest still run; if a fused aggregate fails at run time,
its checks are rerun one by one. Only one value per check comes back to the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType([
    T.StructField("suite", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("observed", T.LongType()),
])

RUN_SCHEMA = T.StructType(RESULT_SCHEMA.fields + [
    T.StructField("severity", T.StringType()),
    T.StructField("elapsed", T.DoubleType()),
    T.StructField("message", T.StringType()),
])


def zero(v: int) -> bool:
    return v == 0


def between(lo: int, hi: int) -> Callable[[int], bool]:
    return lambda v: lo <= v <= hi


def positive(v: int) -> bool:
    return v > 0


class Lazily:
    """A DataFrame that is made when first asked for. Failing to make it is an
    error of the checks that need it, so it is remembered and raised for each."""

    def __init__(self, make: Callable[[], DataFrame]):
        self.make = make

    def __call__(self) -> DataFrame:
        if self.make is not None:
            try:
                self.frame, self.error = self.make(), None
            except Exception as exc:
                self.error = exc
            self.make = None
        if self.error is not None:
            raise self.error
        return self.frame


def made(frame: DataFrame | Lazily) -> DataFrame:
    return frame() if isinstance(frame, Lazily) else frame


@dataclass
class Check:
    """One check: an aggregate over `frame`, the number of distinct `values` in
    it (NULLs left out), or a value read off a schema.

    `passes` decides on the observed value. A violated check with severity
    'warn' reports 'warn' instead of 'fail'.
    """

    name: str
    category: str
    frame: DataFrame | Lazily | None = None
    expr: Callable[[DataFrame], Column] | None = None
    values: Callable[[], Column] | None = None
    schema_value: Callable[[], int] | None = None
    passes: Callable[[int], bool] = zero
    severity: str = "error"
    meta: dict = field(default_factory=dict)
    # Derived checks combine the observed values of other checks.
    inputs: list[Check] = field(default_factory=list)
    combine: Callable[..., int] | None = None


def row_count_check(frame: DataFrame | Lazily) -> Check:
    """The row count of a frame, as an input for derived checks."""
    return Check("row count", "internal", frame=frame, expr=lambda d: F.count(F.lit(1)))


def count_difference(name: str, category: str, a: DataFrame | Lazily, b: DataFrame | Lazily, severity: str = "error") -> Check:
    """Absolute difference of two row counts, each taken from the fused
    aggregate of its own frame."""
    return Check(name, category, inputs=[row_count_check(a), row_count_check(b)],
                 combine=lambda x, y: abs(x - y), severity=severity)


def without_repeats(name: str, category: str, frame: DataFrame | Lazily, column: str) -> Check:
    """Rows minus distinct non-null values: each NULL and each repeat counts."""
    distinct = Check("distinct values", "internal", frame=frame, values=lambda: F.col(column))
    return Check(name, category, inputs=[row_count_check(frame), distinct], combine=lambda rows, values: rows - values)


def _status(check: Check, observed: int | None, error: str | None) -> str:
    if error is not None or observed is None:
        return "error"
    if check.passes(observed):
        return "pass"
    return "warn" if check.severity == "warn" else "fail"


# Fused aggregates of different frames are submitted as concurrent jobs.
CONCURRENT_JOBS = 8


def _aggregates(frame: DataFrame, exprs: list[Column]) -> list[int | None]:
    return list(frame.agg(*[e.alias(f"c{j}") for j, e in enumerate(exprs)]).collect()[0])


def distinct_counts(frame: DataFrame, values: list[Column]) -> list[int]:
    """The number of distinct non-null values of each column, exactly, in one pass."""
    pairs = F.array(*[F.struct(F.lit(j).alias("at"), v.cast("string").alias("value")) for j, v in enumerate(values)])
    distinct = frame.select(F.inline(pairs)).where("value is not null").distinct()
    counts = {r["at"]: r["count"] for r in distinct.groupBy("at").count().collect()}
    return [counts.get(j, 0) for j in range(len(values))]


def _run_group(frame: DataFrame, members: list[tuple[int, Column]], run) -> dict[int, tuple[int | None, str | None, float]]:
    """The results of some checks over one frame, together or, if that fails, one by one."""
    start = time.perf_counter()
    try:
        found = run(frame, [e for _, e in members])
        spent = (time.perf_counter() - start) / len(members)
        return {i: (None if v is None else int(v), None, spent) for (i, _), v in zip(members, found, strict=True)}
    except Exception as exc:
        if len(members) == 1:
            return {members[0][0]: (None, str(exc).splitlines()[0], time.perf_counter() - start)}
        return {i: r for one in members for i, r in _run_group(frame, [one], run).items()}


def _evaluate(checks: list[Check]) -> dict[int, tuple[int | None, str | None, float]]:
    """Observed value, error text and seconds spent, per check index.
    Inputs of derived checks join the fused aggregates of their frames."""
    plan: list[Check] = []
    slots: dict[int, list[int]] = {}
    for i, chk in enumerate(checks):
        parts = chk.inputs if chk.combine is not None else [chk]
        slots[i] = list(range(len(plan), len(plan) + len(parts)))
        plan.extend(parts)
    values = _evaluate_plain(plan)
    out = {}
    for i, chk in enumerate(checks):
        got = [values[k] for k in slots[i]]
        if chk.combine is None:
            out[i] = got[0]
            continue
        errors = [g[1] for g in got if g[1] is not None]
        if errors or any(g[0] is None for g in got):
            out[i] = (None, errors[0] if errors else "an input has no value", 0.0)
        else:
            out[i] = (int(chk.combine(*[g[0] for g in got])), None, sum(g[2] for g in got))
    return out


def _evaluate_plain(checks: list[Check]) -> dict[int, tuple[int | None, str | None, float]]:
    out: dict[int, tuple[int | None, str | None, float]] = {}
    groups: dict[tuple, list[tuple[int, Column]]] = {}
    frames: dict[int, DataFrame] = {}
    for i, chk in enumerate(checks):
        try:
            if chk.schema_value is not None:
                out[i] = (int(chk.schema_value()), None, 0.0)
                continue
            frame = made(chk.frame)
            expr = chk.expr(frame) if chk.values is None else chk.values()
            frame.select(expr.alias("v")).schema  # analysis only, no scan
        except Exception as exc:  # the check cannot run; the rest still do
            out[i] = (None, str(exc).splitlines()[0], 0.0)
            continue
        frames[id(frame)] = frame
        groups.setdefault((id(frame), _aggregates if chk.values is None else distinct_counts), []).append((i, expr))
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        for result in pool.map(lambda group: _run_group(frames[group[0]], groups[group], group[1]), list(groups)):
            out.update(result)
    return out


def run_checks(spark: SparkSession, suite: str, checks: list[Check]) -> DataFrame:
    """All checks of a suite, with severity, time spent and any error text."""
    return run_suites(spark, {suite: checks})


def run_suites(spark: SparkSession, suites: dict[str, list[Check]]) -> DataFrame:
    """Several suites at once: checks of different suites that read the same
    DataFrame share one fused aggregate (one scan for all of them)."""
    flat = [(suite, chk) for suite, checks in suites.items() for chk in checks]
    values = _evaluate([chk for _, chk in flat])
    rows = []
    for i, (suite, chk) in enumerate(flat):
        observed, error, spent = values[i]
        rows.append((suite, chk.name, chk.category, _status(chk, observed, error),
                     observed if error is None else None, chk.severity, float(spent), error))
    return spark.createDataFrame(rows, RUN_SCHEMA)


def run_suite(spark: SparkSession, suite: str, checks: list[Check]) -> DataFrame:
    """One row per check: suite, check_name, category, status, observed."""
    return run_checks(spark, suite, checks).select(*[f.name for f in RESULT_SCHEMA.fields])


def summarize(results: DataFrame, by: list[str]) -> DataFrame:
    """Passed, failed, warned, errored and total per group; any other status
    counts as errored."""
    s = F.col("status")
    return results.groupBy(*by).agg(
        F.count_if(s == "pass").alias("passed"),
        F.count_if(s == "fail").alias("failed"),
        F.count_if(s == "warn").alias("warned"),
        F.count_if(~s.isin("pass", "fail", "warn") | s.isNull()).alias("errored"),
        F.count(F.lit(1)).alias("total"),
    )
