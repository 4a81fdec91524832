"""Reading source tables and publishing results."""

from partymerge.sources.tables import (
    SkippedSource,
    inline_months,
    read_folder_table,
    scan_many_tolerant,
    scan_table,
)
from partymerge.sources.sinks import publish_table, register_view, temp_view_sql
from partymerge.sources.storage import fresh_dir, shared_dir

__all__ = [
    "SkippedSource",
    "inline_months",
    "read_folder_table",
    "scan_many_tolerant",
    "scan_table",
    "publish_table",
    "register_view",
    "temp_view_sql",
    "fresh_dir",
    "shared_dir",
]
