"""Structured Streaming jobs that keep per-asset snapshot tables current."""

from wearline.streaming.snapshots import (
    anchors_of, failure_anchor_stream, file_stream, latest_record_stream, merge_latest, replace_rows,
    trend_snapshot_stream,
)
from wearline.streaming.tables import VersionedTable

__all__ = [
    "VersionedTable", "anchors_of", "failure_anchor_stream", "file_stream", "latest_record_stream",
    "merge_latest", "replace_rows", "trend_snapshot_stream",
]
