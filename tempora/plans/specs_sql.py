"""Expected-result SQL for the spec jobs, as written for DuckDB.

Column lists come from the database's ``information_schema.columns``, where
each table registered under its own name lists its columns.
"""

from tempora.plans.customer_sql import CUSTOMER_MERGE_REPORT_SQL
from tempora.plans.subscription_sql import SUBSCRIPTION_MERGE_REPORT_SQL

#: Each merge parameter row checked against its tables' columns.
MERGE_SPEC_VALIDATION_SQL = """
    WITH c AS (SELECT table_name, list(column_name) AS cols FROM information_schema.columns GROUP BY table_name),
    s AS (SELECT m.*, coalesce(src.cols, []) AS src_cols, coalesce(tgt.cols, []) AS tgt_cols
          FROM merge_specs m LEFT JOIN c src ON src.table_name = m.source_table
                             LEFT JOIN c tgt ON tgt.table_name = m.target_table),
    p AS (
      SELECT spec_name, list_filter([
        CASE WHEN len(key_columns) = 0 THEN 'no_keys' END,
        CASE WHEN len(change_columns) = 0 THEN 'no_tracked' END,
        CASE WHEN len(list_intersect(key_columns, change_columns)) > 0 THEN 'overlap' END,
        CASE WHEN len(list_filter(key_columns || change_columns || [start_column, end_column, current_column],
                                  lambda x: NOT list_contains(tgt_cols, x))) > 0
               OR len(list_filter(key_columns || change_columns
                                  || CASE WHEN order_column IS NULL THEN []::VARCHAR[] ELSE [order_column] END,
                                  lambda x: NOT list_contains(src_cols, x))) > 0 THEN 'missing_column' END,
        CASE WHEN list_contains(src_cols, start_column) OR list_contains(src_cols, end_column)
               OR list_contains(src_cols, current_column) THEN 'control_in_source' END,
        CASE WHEN high_date IS NOT NULL AND try_strptime(high_date, '%Y-%m-%d %H:%M:%S') IS NULL
             THEN 'bad_high_date' END
      ], lambda x: x IS NOT NULL) AS problems
      FROM s)
    SELECT spec_name, list_sort(list_distinct(problems)) AS problems, len(problems) = 0 AS valid FROM p"""

#: One status row per spec: the first customer batch (delta, so the full spec
#: is skipped) and the first subscription batch.
SPEC_DRIVEN_MERGE_RUN_SQL = f"""
    WITH c AS ({CUSTOMER_MERGE_REPORT_SQL}),
    s AS ({SUBSCRIPTION_MERGE_REPORT_SQL})
    SELECT 'customer_history' AS spec_name, batch_id, status, new_keys, changed_keys, unchanged_keys,
           closed_missing, rejected_rows FROM c
    UNION ALL
    SELECT 'customer_history_full', CAST(NULL AS BIGINT), 'SKIPPED', 0, 0, 0, 0, 0
    UNION ALL
    SELECT 'subscription_history', batch_id, status, new_keys, changed_keys, unchanged_keys, 0,
           null_key_rows + repeated_key_rows FROM s"""
