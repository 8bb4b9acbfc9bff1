"""DataFrame -> DataFrame operators over fleet panels."""

from wearline.operators.fill import forward_fill
from wearline.operators.joins import (
    failed_assets_only, join_coverage, join_specifications, join_time_to_event, resolve_labels,
)
from wearline.operators.keys import ASSET, TIME, from_canonical, to_canonical
from wearline.operators.outcomes import (
    attach_failure_date, binned_labels, failure_events, horizon_filter, last_failure,
)
from wearline.operators.ordering import head_rows, sort_panel
from wearline.operators.panel import build_panel, canonical_rows, keep_greatest, value_order
from wearline.operators.quality import (
    auto_rolling_columns, column_roles, drop_empty_columns, empty_columns, key_uniqueness,
    label_distribution, sequence_lengths, table_profile,
)
from wearline.operators.rolling import add_trends, latest_with_trends
from wearline.operators.snapshot import last_readout

__all__ = [
    "ASSET", "TIME", "add_trends", "attach_failure_date", "auto_rolling_columns", "binned_labels",
    "build_panel", "canonical_rows", "column_roles", "drop_empty_columns", "empty_columns",
    "failed_assets_only", "failure_events", "forward_fill", "from_canonical", "head_rows",
    "horizon_filter", "join_coverage", "join_specifications", "join_time_to_event", "keep_greatest",
    "key_uniqueness", "label_distribution", "last_failure", "last_readout", "latest_with_trends",
    "resolve_labels", "sequence_lengths", "sort_panel", "table_profile", "to_canonical", "value_order",
]
