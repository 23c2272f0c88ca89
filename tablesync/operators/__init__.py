"""DataFrame-to-DataFrame building blocks of the sync feeds and merges."""

from tablesync.operators.filters import active_only, exclude_ids, project_rename
from tablesync.operators.joins import (
    join_all_sites,
    join_existing_link,
    join_site_for_service,
    lookup,
)
from tablesync.operators.upsert import (
    MergeOutcome,
    MergeRejected,
    MergeSpec,
    MergeStats,
    marked_merge,
    conflicting_target_rows,
    merge_stats,
    upsert,
)

__all__ = [
    "active_only", "exclude_ids", "project_rename", "join_all_sites",
    "join_existing_link", "join_site_for_service", "lookup", "MergeOutcome",
    "MergeRejected", "MergeSpec", "MergeStats", "marked_merge", "conflicting_target_rows",
    "merge_stats", "upsert",
]
