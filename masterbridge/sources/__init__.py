"""Sources and sinks: raw tables, feed extracts, crosswalk seeds, tables, history."""

from masterbridge.sources.readers import (
    apply_declared_types,
    load_class_crosswalk,
    load_crosswalk,
    load_strategy_crosswalk,
    read_as_delivered,
    read_crosswalk_csv,
    read_csv_feed,
    read_extract_source,
    read_source,
    table_path,
    table_state,
)
from masterbridge.sources.sinks import (
    checkpoint_root,
    exposed_view,
    latest_results,
    newest_run,
    publish_counted,
    publish_table,
    publish_view,
    published_folder,
    published_from,
    read_published,
    table_versions,
    workspace,
    write_results,
)

__all__ = [
    "apply_declared_types",
    "checkpoint_root",
    "exposed_view",
    "latest_results",
    "load_class_crosswalk",
    "load_crosswalk",
    "load_strategy_crosswalk",
    "newest_run",
    "publish_counted",
    "publish_table",
    "publish_view",
    "published_folder",
    "published_from",
    "read_as_delivered",
    "read_crosswalk_csv",
    "read_csv_feed",
    "read_extract_source",
    "read_published",
    "read_source",
    "table_path",
    "table_state",
    "table_versions",
    "workspace",
    "write_results",
]
