"""Expected-result SQL for the customer reports, as written for DuckDB.

Each constant restates what one job in :mod:`tempora.plans.customer_reports`
returns with its default parameters. Approximate reports (distinct keys,
heavy keys, quantiles) have no entry: their results are checked against exact
counts within the promised error instead.
"""

_ATTRS = ("customer_name", "address", "city", "state", "zip_code", "email")
_A = ", ".join(_ATTRS)

#: History rows valid at 2022-01-01 00:00.
CUSTOMER_DIM_AS_OF_SQL = """
    SELECT * FROM customer_dim
    WHERE valid_from <= TIMESTAMP '2022-01-01 00:00:00'
      AND (valid_to IS NULL OR TIMESTAMP '2022-01-01 00:00:00' < valid_to)"""

#: Versions opened or closed in [2022-01-01, 2023-01-01).
CUSTOMER_CHANGES_BETWEEN_SQL = f"""
    SELECT customer_id, 'opened' AS event, valid_from AS event_time, {_A} FROM customer_dim
    WHERE valid_from >= TIMESTAMP '2022-01-01' AND valid_from < TIMESTAMP '2023-01-01'
    UNION ALL
    SELECT customer_id, 'closed', valid_to, {_A} FROM customer_dim
    WHERE valid_to >= TIMESTAMP '2022-01-01' AND valid_to < TIMESTAMP '2023-01-01'"""

_DIFF = " UNION ALL ".join(
    f"SELECT month, '{a}' AS attribute FROM t WHERE {a} IS DISTINCT FROM prev_{a}" for a in _ATTRS
)

#: Per month and attribute, transitions between consecutive distinct versions that changed it.
CUSTOMER_ATTRIBUTE_CHANGE_COUNTS_SQL = f"""
    WITH d AS (SELECT DISTINCT customer_id, {_A}, valid_from, valid_to FROM customer_dim),
    t AS (
      SELECT date_trunc('month', valid_from) AS month, {_A},
             {", ".join(f"lag({a}) OVER w AS prev_{a}" for a in _ATTRS)},
             row_number() OVER w AS rn
      FROM d
      WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, valid_to NULLS LAST,
                   {", ".join(f"{a} NULLS FIRST" for a in _ATTRS)}))
    SELECT month, attribute, count(*) AS changes
    FROM ({_DIFF.replace("FROM t WHERE", "FROM t WHERE rn > 1 AND")})
    GROUP BY month, attribute"""

#: Per customer: versions, distinct versions, span, current and open rows.
CUSTOMER_VERSIONS_PER_KEY_SQL = """
    WITH r AS (SELECT *, count(*) AS n FROM customer_dim GROUP BY ALL)
    SELECT customer_id, sum(n) AS versions, count(*) AS distinct_versions,
           min(valid_from) AS first_from, max(valid_from) AS last_from,
           sum(CASE WHEN is_current THEN n ELSE 0 END) AS current_rows,
           sum(CASE WHEN valid_to IS NULL THEN n ELSE 0 END) AS open_rows
    FROM r GROUP BY customer_id"""

#: Runs of touching versions with equal attributes, collapsed.
CUSTOMER_HISTORY_COMPACTION_SQL = f"""
    WITH d AS (SELECT DISTINCT * FROM customer_dim),
    o AS (
      SELECT *, row_number() OVER w AS pos,
             CASE WHEN {" AND ".join(f"{a} IS NOT DISTINCT FROM lag({a}) OVER w" for a in _ATTRS)}
                   AND lag(valid_to) OVER w = valid_from THEN 0 ELSE 1 END AS new_run
      FROM d
      WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, valid_to NULLS LAST,
                   {", ".join(f"{a} NULLS FIRST" for a in _ATTRS)}, is_current NULLS FIRST)),
    r AS (SELECT *, sum(new_run) OVER (PARTITION BY customer_id ORDER BY pos) AS run FROM o)
    SELECT customer_id, {", ".join(f"arg_max_null({a}, pos) AS {a}" for a in _ATTRS)},
           arg_min(valid_from, pos) AS valid_from, arg_max_null(valid_to, pos) AS valid_to,
           arg_max_null(is_current, pos) AS is_current
    FROM r GROUP BY customer_id, run"""

#: One current version per customer: older current rows closed at the next one's start.
CUSTOMER_CURRENT_REPAIR_SQL = f"""
    WITH d AS (SELECT DISTINCT * FROM customer_dim),
    m AS (SELECT *, (is_current IS TRUE OR (is_current IS NULL AND valid_to IS NULL)) AS cur FROM d),
    c AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS nxt
          FROM m WHERE cur)
    SELECT customer_id, {_A}, valid_from, CASE WHEN nxt IS NULL THEN valid_to ELSE nxt END AS valid_to,
           nxt IS NULL AS is_current FROM c
    UNION ALL
    SELECT customer_id, {_A}, valid_from, valid_to, FALSE FROM m WHERE NOT cur"""

#: History rows with a version number, sorted by customer and version.
CUSTOMER_VERSION_HISTORY_SQL = f"""
    SELECT customer_id,
           CAST(row_number() OVER (PARTITION BY customer_id ORDER BY valid_from, valid_to NULLS LAST,
                {", ".join(f"{a} NULLS FIRST" for a in _ATTRS)}, is_current NULLS FIRST) AS INTEGER) AS version_no,
           {_A}, valid_from, valid_to, is_current
    FROM customer_dim"""

#: NULL ends replaced by 9999-12-31 23:59:59.
CUSTOMER_OPEN_END_TO_HIGH_DATE_SQL = f"""
    SELECT customer_id, {_A}, valid_from,
           coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS valid_to, is_current
    FROM customer_dim"""

#: Feed rows with a NULL key.
CUSTOMER_FEED_KEY_QUARANTINE_SQL = "SELECT *, 'null_key' AS reason FROM customer_feed WHERE customer_id IS NULL"

#: Keys not of the form 'CU' and nine digits.
CUSTOMER_FEED_MALFORMED_KEYS_SQL = """
    SELECT customer_id, count(*) AS rows, count(DISTINCT batch_id) AS batches,
           CASE WHEN regexp_full_match(upper(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')), 'CU[0-9]{9}')
                THEN upper(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')) END AS canonical
    FROM customer_feed
    WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, 'CU[0-9]{9}')
    GROUP BY customer_id"""

#: Feed rows occurring more than once.
CUSTOMER_FEED_EXACT_DUPLICATES_SQL = """
    SELECT *, count(*) AS copies FROM customer_feed GROUP BY ALL HAVING count(*) >= 2"""

#: Keys sent twice or more within a batch.
CUSTOMER_FEED_REPEATED_KEYS_SQL = """
    WITH r AS (SELECT *, count(*) AS n FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY ALL),
    m AS (SELECT *, max(last_updated_at) OVER (PARTITION BY batch_id, customer_id) AS mx FROM r)
    SELECT batch_id, customer_id, sum(n) AS rows, count(*) AS distinct_rows,
           sum(CASE WHEN last_updated_at IS NULL THEN n ELSE 0 END) AS null_timestamps,
           count(*) FILTER (WHERE last_updated_at = mx) >= 2 AS latest_tied
    FROM m GROUP BY batch_id, customer_id HAVING sum(n) >= 2"""

#: Late feed rows and whether each won its key in its batch.
CUSTOMER_LATE_FEED_ROWS_SQL = f"""
    WITH f AS (SELECT * FROM customer_feed WHERE customer_id IS NOT NULL AND last_updated_at IS NOT NULL),
    w AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY batch_id, customer_id
          ORDER BY last_updated_at DESC NULLS LAST, {", ".join(f"{a} DESC NULLS LAST" for a in _ATTRS)}) = 1),
    late AS (SELECT DISTINCT f.*, b.period_start FROM f JOIN load_batches b USING (batch_id)
             WHERE f.last_updated_at < b.period_start)
    SELECT l.customer_id, l.batch_id, l.last_updated_at,
           CAST(floor(epoch_us(l.period_start - l.last_updated_at) / 86400000000.0) AS INTEGER) AS lag_days,
           coalesce(w.customer_id IS NOT NULL AND {" AND ".join(f"l.{a} IS NOT DISTINCT FROM w.{a}" for a in _ATTRS)}
                    AND l.last_updated_at IS NOT DISTINCT FROM w.last_updated_at, FALSE) AS won
    FROM late l LEFT JOIN w ON l.batch_id = w.batch_id AND l.customer_id = w.customer_id"""

#: One quality row per feed batch.
CUSTOMER_FEED_BATCH_PROFILE_SQL = """
    WITH r AS (SELECT *, count(*) AS n FROM customer_feed GROUP BY ALL),
    k AS (SELECT batch_id, customer_id, sum(n) AS c FROM r WHERE customer_id IS NOT NULL GROUP BY ALL),
    a AS (SELECT r.batch_id, sum(n) AS rows, count(*) AS distinct_rows,
                 sum(CASE WHEN customer_id IS NULL THEN n ELSE 0 END) AS null_keys,
                 sum(CASE WHEN last_updated_at IS NULL THEN n ELSE 0 END) AS null_timestamps,
                 sum(CASE WHEN last_updated_at < b.period_start THEN n ELSE 0 END) AS late_rows
          FROM r LEFT JOIN load_batches b USING (batch_id) GROUP BY r.batch_id),
    kk AS (SELECT batch_id, count(*) AS keys, count(*) FILTER (WHERE c >= 2) AS repeated_keys,
                  max(c) AS hot_key_rows FROM k GROUP BY batch_id)
    SELECT a.batch_id, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
           CAST(coalesce(keys, 0) AS BIGINT) AS keys, CAST(null_keys AS BIGINT) AS null_keys,
           CAST(null_timestamps AS BIGINT) AS null_timestamps, CAST(late_rows AS BIGINT) AS late_rows,
           CAST(coalesce(repeated_keys, 0) AS BIGINT) AS repeated_keys,
           CAST(coalesce(hot_key_rows, 0) AS BIGINT) AS hot_key_rows
    FROM a LEFT JOIN kk USING (batch_id)"""

_ALL = ("customer_id", *_ATTRS, "valid_from", "valid_to", "is_current")
_SAME_ROW = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _ALL)

#: History keys breaking each rule, with the rows taking part; overlaps by brute force.
CUSTOMER_DIM_INTEGRITY_VIOLATIONS_SQL = f"""
    WITH r AS (SELECT *, count(*) AS n FROM customer_dim GROUP BY ALL),
    ov AS (
      SELECT a.customer_id, sum(a.n) AS n FROM r a
      WHERE EXISTS (
        SELECT 1 FROM r b
        WHERE b.customer_id = a.customer_id AND NOT ({_SAME_ROW})
          AND greatest(a.valid_from, b.valid_from)
              < least(coalesce(a.valid_to, TIMESTAMP 'infinity'), coalesce(b.valid_to, TIMESTAMP 'infinity')))
      GROUP BY a.customer_id),
    k AS (
      SELECT customer_id, sum(n) AS all_rows,
             sum(CASE WHEN is_current THEN n ELSE 0 END) AS cur,
             sum(CASE WHEN is_current IS NULL THEN n ELSE 0 END) AS null_flag,
             sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS dups,
             sum(CASE WHEN valid_to IS NOT NULL AND valid_to <= valid_from THEN n ELSE 0 END) AS bad,
             sum(CASE WHEN valid_to IS NULL AND is_current IS NOT TRUE THEN n ELSE 0 END) AS open_nc
      FROM r GROUP BY customer_id)
    SELECT customer_id, rule, CAST(rows AS BIGINT) AS rows FROM (
      SELECT customer_id, 'multiple_current' AS rule, cur AS rows FROM k WHERE cur >= 2
      UNION ALL SELECT customer_id, 'no_current', all_rows FROM k WHERE cur = 0
      UNION ALL SELECT customer_id, 'null_flag', null_flag FROM k WHERE null_flag > 0
      UNION ALL SELECT customer_id, 'duplicate_row', dups FROM k WHERE dups > 0
      UNION ALL SELECT customer_id, 'bad_interval', bad FROM k WHERE bad > 0
      UNION ALL SELECT customer_id, 'overlap', n FROM ov
      UNION ALL SELECT customer_id, 'open_not_current', open_nc FROM k WHERE open_nc > 0)"""

#: Keys holding at least 1 % of the non-NULL-key feed rows, with exact counts.
CUSTOMER_FEED_HEAVY_KEYS_SQL = """
    WITH f AS (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL),
    n AS (SELECT count(*) AS total FROM f)
    SELECT customer_id, count(*) AS approx_rows, count(*) / any_value(n.total) AS share
    FROM f, n GROUP BY customer_id HAVING count(*) >= 0.01 * any_value(n.total)"""
