"""Parent-pointer forests: flattening from the roots, and diagnosing the rest.

Flattening is a frontier loop of equi-joins, one per tree level: the rows
emitted at depth d are joined to the rows whose parent is one of their codes.
Each level is checkpointed into the shared checkpoint folder, so lineage stays
one level long and a lost executor recomputes at most one join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from masterbridge.functions.text import extend_path
from masterbridge.operators.joins import lookup_join
from masterbridge.sources.sinks import checkpoint_root


class HierarchyTooDeep(RuntimeError):
    """The walk from the roots went past the allowed number of levels."""


def _checkpoint_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a level and count its rows in the same job (an observed
    metric of the checkpoint write)."""
    obs = Observation("level")
    stored = df.observe(obs, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    return stored, int(obs.get["rows"])


def _chains(nodes: DataFrame, code: str, parent: str, name: str, steps: int, sep: str) -> list[DataFrame]:
    """For j = 1..steps, every downward chain of j rows c1 -> ... -> cj (each
    row's parent is the previous row's code): the last row's columns, the
    chain's anchor (c1's parent) and the names below the anchor joined by sep.
    Duplicate codes give one chain per combination of rows."""
    base_cols = nodes.columns
    first = nodes.where(F.col(parent).isNotNull()).select(
        *base_cols, F.col(parent).alias("_anchor"), F.col(name).alias("_suffix"))
    chains = [first.checkpoint(eager=True)]
    for _ in range(1, steps):
        prev = chains[-1].select(F.col(code).alias(parent), "_anchor", F.col("_suffix").alias("_above"))
        longer = lookup_join(nodes.where(F.col(parent).isNotNull()), prev, parent, "inner").select(
            *base_cols, "_anchor", extend_path(F.col("_above"), F.col(name), sep).alias("_suffix"))
        chains.append(longer.checkpoint(eager=True))
    return chains


def _checkpoint_counted_by_depth(df: DataFrame, depths: list[int]) -> tuple[DataFrame, dict[int, int]]:
    """Checkpoint rows of several levels and count each level in the same job."""
    obs = Observation("levels")
    metrics = [F.count_if(F.col("resolved_depth") == d).alias(f"d{d}") for d in depths]
    stored = df.observe(obs, *metrics).checkpoint(eager=True)
    got = obs.get
    return stored, {d: int(got[f"d{d}"]) for d in depths}


def flatten_hierarchy(nodes: DataFrame, code: str, parent: str, name: str, max_depth: int = 100,
                      sep: str = " > ", levels_per_pass: int = 4) -> DataFrame:
    """Every node reachable from a root, once per path from a root.

    Roots are rows whose parent is NULL or ''. Adds top_level_code,
    top_level_name, hierarchy_path (names joined by `sep`; NULL once any name
    on the way is NULL) and resolved_depth (1 at the roots). A code delivered
    twice repeats its descendants; orphans and cycles never reached from a
    root are left out. Raises HierarchyTooDeep past `max_depth` levels.

    Chains of up to `levels_per_pass` rows are built once; each pass then
    joins them to the deepest level found so far, emitting that many levels
    in one job (one checkpoint per pass).
    """
    checkpoint_root(nodes.sparkSession)
    base_cols = nodes.columns
    # The cleaned rows are read by every pass; store them once.
    nodes = nodes.checkpoint(eager=True)
    level, rows = _checkpoint_counted(nodes.where(F.col(parent).isNull() | (F.col(parent) == "")).select(
        *base_cols,
        F.col(code).alias("top_level_code"),
        F.col(name).alias("top_level_name"),
        F.col(name).alias("hierarchy_path"),
        F.lit(1).alias("resolved_depth"),
    ))
    parts = [level]
    chains = _chains(nodes, code, parent, name, max(1, levels_per_pass), sep)
    depth = 1
    while rows > 0:
        frontier = level.select(
            F.col(code).alias("_anchor"),
            F.col("top_level_code"),
            F.col("top_level_name"),
            F.col("hierarchy_path").alias("_parent_path"),
        ).where(F.col("_anchor").isNotNull())
        batch = None
        for j, chain in enumerate(chains, start=1):
            reached = lookup_join(chain, frontier, "_anchor", "inner", lookup_rows=rows).select(
                *base_cols,
                "top_level_code",
                "top_level_name",
                extend_path(F.col("_parent_path"), F.col("_suffix"), sep).alias("hierarchy_path"),
                F.lit(depth + j).alias("resolved_depth"),
            )
            batch = reached if batch is None else batch.unionByName(reached)
        depths = list(range(depth + 1, depth + len(chains) + 1))
        stored, counts = _checkpoint_counted_by_depth(batch, depths)
        deepest = max((d for d in depths if counts[d] > 0), default=None)
        if deepest is not None and deepest > max_depth:
            raise HierarchyTooDeep(f"hierarchy deeper than {max_depth} levels")
        parts.append(stored)
        depth = depths[-1]
        rows = counts[depth]
        level = stored.where(F.col("resolved_depth") == depth)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def tree_anomalies(nodes: DataFrame, reached: DataFrame, code: str, parent: str) -> DataFrame:
    """Why each code outside the flattened tree was dropped.

    `nodes` are the cleaned rows, `reached` the codes the flattening emitted.
    Walking parent pointers upward from a dropped code either returns to a
    code already visited ('cycle') or hits a parent that is no class's code
    ('orphan', with that code as missing_parent). The walk is pointer doubling:
    each round jumps twice as far, so it needs log2(n) rounds of joins, not
    one per level. A code with several parents uses the smallest.
    """
    checkpoint_root(nodes.sparkSession)
    all_codes = nodes.where(F.col(code).isNotNull()).select(F.col(code).alias("_known")).distinct()
    dropped = (
        nodes.where(F.col(code).isNotNull())
        .join(reached.select(F.col(code)).distinct(), code, "left_anti")
        .groupBy(code)
        .agg(F.min(parent).alias("_ptr"))
    )
    state = (
        dropped.join(all_codes, F.col("_ptr") == F.col("_known"), "left")
        .select(
            F.col(code).alias("node"),
            F.col("_ptr").alias("ptr"),
            F.when(F.col("_known").isNull(), F.col("_ptr")).alias("missing"),
            F.col("_known").isNull().alias("resolved"),
        )
        .checkpoint(eager=True)
    )
    n = state.count()
    rounds = math.ceil(math.log2(n)) + 1 if n > 1 else 1
    for _ in range(rounds):
        if state.where(~F.col("resolved")).isEmpty():
            break
        target = state.select(
            F.col("node").alias("ptr"), F.col("ptr").alias("t_ptr"),
            F.col("missing").alias("t_missing"), F.col("resolved").alias("t_resolved"),
        )
        state = (
            lookup_join(state, target, "ptr")
            .select(
                "node",
                F.when(F.col("resolved"), F.col("ptr")).otherwise(F.col("t_ptr")).alias("ptr"),
                F.when(F.col("resolved"), F.col("missing"))
                .when(F.col("t_resolved"), F.col("t_missing")).alias("missing"),
                (F.col("resolved") | F.coalesce(F.col("t_resolved"), F.lit(False))).alias("resolved"),
            )
            .checkpoint(eager=True)
        )
    return state.select(
        F.col("node").alias(code),
        F.when(F.col("resolved"), F.lit("orphan")).otherwise(F.lit("cycle")).alias("reason"),
        F.when(F.col("resolved"), F.col("missing")).alias("missing_parent"),
    )
