"""The layers of one build (raw, staged, mapped, mart), each built when first asked for.

Checks, reports and reconciliations read the same layers. Within one Spark
application the written maps and mart of a source folder are reused as long as
its tables are unchanged; a new delivery or an edited crosswalk leads to a new
build, and a refresh replaces what later checks read. Maps and mart are
published under names that stay the same (see `published_folder`), each
replaced only by a complete new version.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from masterbridge.plans import mapping, staging
from masterbridge.plans.mapping import FALLBACK_LABEL
from masterbridge.plans.mart import DEFAULT_RUN_TS, build_mart
from masterbridge.sources import (
    exposed_view,
    load_class_crosswalk,
    load_strategy_crosswalk,
    publish_counted,
    publish_table,
    publish_view,
    published_folder,
    read_as_delivered,
    read_source,
    table_state,
)

SOURCE_TABLES = ("securities", "asset_classes", "security_classifications", "class_crosswalk", "strategy_crosswalk")


def stage_as_view(spark: SparkSession, source_dir: str, table: str, read=read_source) -> DataFrame:
    """Stage a raw table and expose it, noting the state of the table it was staged from."""
    view, stage = STAGED[table]
    origin = (source_dir, table_state(spark, source_dir, table))
    return publish_view(stage(read(spark, table, source_dir)), view, origin)


def staged_view(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The exposed staging of a raw table; staged anew if the table has changed since."""
    ready = exposed_view(spark, STAGED[table][0], (source_dir, table_state(spark, source_dir, table)))
    return stage_as_view(spark, source_dir, table) if ready is None else ready


STAGED = {"securities": ("stg_securities", staging.stage_securities), "asset_classes": ("stg_asset_classes", staging.stage_asset_classes)}


class Layers:
    """The layers of one source folder. Asking for a layer builds it and the
    ones it needs, no others. A layer that is set beforehand is taken as it is."""

    def __init__(self, spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                 fallback_label: str = FALLBACK_LABEL, target: str | None = None, **given: DataFrame):
        self.spark, self.source_dir, self.run_ts, self.fallback_label = spark, source_dir, run_ts, fallback_label
        self.target = target or published_folder(spark, source_dir)
        self.__dict__.update(given)

    @cached_property
    def securities(self) -> DataFrame:
        return read_as_delivered(self.spark, "securities", self.source_dir)

    @cached_property
    def asset_classes(self) -> DataFrame:
        return read_as_delivered(self.spark, "asset_classes", self.source_dir)

    @cached_property
    def classifications(self) -> DataFrame:
        return read_as_delivered(self.spark, "security_classifications", self.source_dir)

    @cached_property
    def class_crosswalk(self) -> DataFrame:
        return load_class_crosswalk(self.spark, self.source_dir)

    @cached_property
    def strategy_crosswalk(self) -> DataFrame:
        return load_strategy_crosswalk(self.spark, self.source_dir)

    @cached_property
    def staged_securities(self) -> DataFrame:
        return stage_as_view(self.spark, self.source_dir, "securities")

    @cached_property
    def delivered_securities(self) -> DataFrame:
        """Staged securities for checks, with the columns that the delivery allows."""
        return staging.stage_delivered(self.securities)

    @cached_property
    def staged_classes(self) -> DataFrame:
        return stage_as_view(self.spark, self.source_dir, "asset_classes")

    @cached_property
    def _class_map(self) -> tuple[DataFrame, int | None]:
        made = mapping.map_asset_class(self.staged_classes, self.class_crosswalk, self.run_ts, self.fallback_label)
        return publish_counted(made, f"{self.target}/class_map")

    @cached_property
    def class_map(self) -> DataFrame:
        return self._class_map[0]

    @cached_property
    def _strategy_map(self) -> tuple[DataFrame, int | None]:
        class_map, rows = self._class_map
        made = mapping.map_strategy(self.staged_securities, class_map, self.strategy_crosswalk, self.run_ts, False, rows)
        return publish_counted(made, f"{self.target}/strategy_map")

    @cached_property
    def strategy_map(self) -> DataFrame:
        return self._strategy_map[0]

    @cached_property
    def mart(self) -> DataFrame:
        (class_map, class_rows), (strategy_map, strategy_rows) = self._class_map, self._strategy_map
        return publish_table(build_mart(self.staged_securities, class_map, strategy_map, self.run_ts, False,
                                        self.fallback_label, class_rows, strategy_rows), f"{self.target}/mart")


class PublishedLayers(Layers):
    """Raw tables with the maps and mart that a past build published in the same folder; nothing is built."""

    class_map = property(lambda self: read_as_delivered(self.spark, "published_class_map", self.source_dir))
    strategy_map = property(lambda self: read_as_delivered(self.spark, "published_strategy_map", self.source_dir))
    mart = property(lambda self: read_as_delivered(self.spark, "published_mart", self.source_dir))


# By application, folder and settings: the state of the tables, and their layers.
_BUILT: dict[tuple, tuple[tuple, Layers]] = {}


def sources_state(spark: SparkSession, source_dir: str) -> tuple:
    """What tells one state of all source tables from another."""
    return tuple(table_state(spark, source_dir, name) for name in SOURCE_TABLES)


def build_layers(spark: SparkSession, source_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                 fallback_label: str = FALLBACK_LABEL, reuse: bool = True, target: str | None = None,
                 state: tuple | None = None, **given: DataFrame) -> Layers:
    """The layers of `source_dir`: the remembered ones if its tables haven't
    changed since, else new ones. With reuse=False they are built anew and
    replace the remembered ones; `given` layers are taken as they are, built
    from the tables in the given `state`."""
    key = (spark.sparkContext.applicationId, source_dir, run_ts, fallback_label)
    state = state or sources_state(spark, source_dir)
    if reuse and key in _BUILT and _BUILT[key][0] == state:
        return _BUILT[key][1]
    layers = Layers(spark, source_dir, run_ts, fallback_label, target, **given)
    _BUILT[key] = (state, layers)
    return layers
