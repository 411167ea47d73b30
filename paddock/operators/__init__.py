"""Table writes, views and relational building blocks."""

from paddock.operators.relational import (
    latest_date,
    latest_per_key,
    latest_snapshot,
    rank_within,
    repeat_counts,
)
from paddock.operators.tables import (
    align_to,
    create_table_as_select,
    declare_external_table,
    drop_partitions_then_append,
    drop_table,
    global_temp_view,
    insert_by_name,
    move_column_last,
    overwrite_table,
    permanent_view,
    replace_partitions,
    table_exists,
    temp_view,
)

__all__ = [
    "latest_date", "latest_per_key",
    "latest_snapshot", "rank_within", "repeat_counts", "align_to", "create_table_as_select",
    "declare_external_table", "drop_partitions_then_append", "drop_table",
    "global_temp_view", "insert_by_name", "move_column_last",
    "overwrite_table", "permanent_view", "replace_partitions", "table_exists", "temp_view",
]
