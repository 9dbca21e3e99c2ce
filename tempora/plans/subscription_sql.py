"""Expected-result SQL for the subscription jobs, as written for DuckDB.

Each constant restates what one job in :mod:`tempora.plans.subscription`
returns with its default parameters (the first subscription batch). Instants
are compared in UTC; the high date is ``9999-12-31 23:59:59`` UTC.
"""

_FIRST = "(SELECT min(batch_id) FROM load_batches WHERE feed_name = 'subscription')"
_HIGH = "TIMESTAMPTZ '9999-12-31 23:59:59+00'"
_PAYLOAD = "customer_id, product_code, plan_tier, seats, monthly_fee, features, billing"


def _eq(a: str, b: str) -> str:
    # NULL equals NULL and NaN equals NaN; lists compare element by element.
    return f"({a} IS NOT DISTINCT FROM {b})"


_TRACKED = ("plan_tier", "seats", "monthly_fee", "features")
_CHANGED = " OR ".join(f"NOT {_eq('s.' + t, 'c.' + t)}" for t in _TRACKED)

_ACCEPTED = f"""
    WITH b AS (SELECT * FROM subscription_feed
               WHERE batch_id = {_FIRST} AND customer_id IS NOT NULL AND product_code IS NOT NULL),
    k AS (SELECT customer_id, product_code FROM (SELECT DISTINCT * FROM b)
          GROUP BY customer_id, product_code HAVING count(*) = 1)
    SELECT DISTINCT b.* FROM b JOIN k USING (customer_id, product_code)"""

_CHANGE_SET = f"""
    WITH s AS ({_ACCEPTED}),
    cls AS (
      SELECT s.customer_id, s.product_code,
             CASE WHEN count(c.customer_id) = 0 THEN 'NEW'
                  WHEN bool_or({_CHANGED}) THEN 'CHANGED' ELSE 'NO_CHANGE' END AS action
      FROM s LEFT JOIN subscription_dim c
        ON s.customer_id = c.customer_id AND s.product_code = c.product_code AND c.is_active
      GROUP BY s.customer_id, s.product_code)
    SELECT {_PAYLOAD}, updated_at, action FROM s JOIN cls USING (customer_id, product_code)"""


def _merge(high: str) -> str:
    return f"""
    WITH cs AS ({_CHANGE_SET}),
    b AS (SELECT CAST(effective_at AS VARCHAR) || '+00' AS t FROM load_batches WHERE batch_id = {_FIRST}),
    eff AS (SELECT CAST(t AS TIMESTAMPTZ) AS t FROM b),
    d AS (SELECT d.*, (d.is_active AND cs.action = 'CHANGED') AS closing
          FROM subscription_dim d LEFT JOIN cs USING (customer_id, product_code))
    SELECT {", ".join("d." + c for c in _PAYLOAD.split(", "))}, d.effective_start,
           CASE WHEN closing THEN eff.t ELSE d.effective_end END AS effective_end,
           CASE WHEN closing THEN FALSE ELSE d.is_active END AS is_active
    FROM d, eff
    UNION ALL
    SELECT {_PAYLOAD}, eff.t, {high}, TRUE FROM cs, eff WHERE action IN ('NEW', 'CHANGED')"""


#: The next subscription history after the first subscription batch.
SUBSCRIPTION_HISTORY_MERGE_SQL = _merge(_HIGH)

#: The same merge with NULL ends on new versions.
SUBSCRIPTION_HISTORY_MERGE_NULLS_END_SQL = _merge("CAST(NULL AS TIMESTAMPTZ)")

#: Accepted keys of the first subscription batch with their action.
SUBSCRIPTION_CHANGE_SET_SQL = _CHANGE_SET

#: Distinct rows of the first batch paired with active versions of their key.
SUBSCRIPTION_KEY_MATCH_SQL = f"""
    WITH s AS (SELECT DISTINCT * FROM subscription_feed WHERE batch_id = {_FIRST})
    SELECT s.customer_id, s.product_code, s.plan_tier, s.updated_at, c.customer_id IS NOT NULL AS matched,
           c.plan_tier AS dim_plan_tier, c.effective_start AS dim_effective_start
    FROM s LEFT JOIN subscription_dim c
      ON s.customer_id = c.customer_id AND s.product_code = c.product_code AND c.is_active"""

#: Distinct source rows of the first batch with no identical active version.
SUBSCRIPTION_ROWS_TO_INSERT_SQL = f"""
    WITH s AS (SELECT DISTINCT {_PAYLOAD}, updated_at FROM subscription_feed
               WHERE batch_id = {_FIRST} AND customer_id IS NOT NULL AND product_code IS NOT NULL)
    SELECT * FROM s WHERE NOT EXISTS (
      SELECT 1 FROM subscription_dim c
      WHERE c.is_active AND c.customer_id = s.customer_id AND c.product_code = s.product_code
        AND {" AND ".join(_eq("s." + t, "c." + t) for t in _TRACKED)})"""

#: Rejected feed rows per distinct row and reason, with copies.
SUBSCRIPTION_REPEATED_KEY_REJECTS_SQL = f"""
    WITH f AS (SELECT * FROM subscription_feed),
    rep AS (SELECT batch_id, customer_id, product_code FROM (SELECT DISTINCT * FROM f
            WHERE customer_id IS NOT NULL AND product_code IS NOT NULL)
            GROUP BY ALL HAVING count(*) >= 2),
    r AS (SELECT f.*, 'null_key' AS reason FROM f WHERE customer_id IS NULL OR product_code IS NULL
          UNION ALL
          SELECT f.*, 'repeated_key' FROM f JOIN rep USING (batch_id, customer_id, product_code))
    SELECT batch_id, {_PAYLOAD}, updated_at, reason, count(*) AS copies FROM r GROUP BY ALL"""

#: Active versions with a NULL end given the high date.
SUBSCRIPTION_OPEN_END_REPAIR_SQL = f"""
    SELECT {_PAYLOAD}, effective_start,
           CASE WHEN is_active AND effective_end IS NULL THEN {_HIGH} ELSE effective_end END AS effective_end,
           is_active
    FROM subscription_dim"""

#: High-date ends turned into NULL.
SUBSCRIPTION_OPEN_END_TO_NULL_SQL = f"""
    SELECT {_PAYLOAD}, effective_start,
           CASE WHEN effective_end = {_HIGH} THEN NULL ELSE effective_end END AS effective_end, is_active
    FROM subscription_dim"""

#: Subscriptions in force at 2024-01-01 00:00 UTC.
SUBSCRIPTION_DIM_AS_OF_SQL = """
    SELECT * FROM subscription_dim
    WHERE effective_start <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
      AND (effective_end IS NULL OR TIMESTAMPTZ '2024-01-01 00:00:00+00' < effective_end)"""

#: Per month start (Jan 2022 to Jan 2025, UTC) and product: in force, fee total, missing fees.
SUBSCRIPTION_FEE_TOTALS_OVER_TIME_SQL = """
    WITH m AS (SELECT CAST(CAST(t AS VARCHAR) || '+00' AS TIMESTAMPTZ) AS month
               FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-02', INTERVAL 1 MONTH) r(t))
    SELECT m.month, d.product_code, count(*) AS subscriptions,
           coalesce(sum(d.monthly_fee) FILTER (WHERE d.monthly_fee IS NOT NULL AND NOT isnan(d.monthly_fee)), 0.0)
             AS fee_total,
           count(*) FILTER (WHERE d.monthly_fee IS NULL OR isnan(d.monthly_fee)) AS fee_missing
    FROM subscription_dim d JOIN m
      ON d.effective_start <= m.month AND (d.effective_end IS NULL OR m.month < d.effective_end)
    GROUP BY m.month, d.product_code"""


def _replay() -> str:
    """Every subscription batch applied in order, stated without a loop.

    Per key, the events are the batches where the key is accepted (both parts
    set, one distinct row). Before its first event a key's state is its active
    rows in the history; after an event it is that event's row. Active rows
    close at the key's first CHANGED event, opened versions at the next one.
    """
    lag = ", ".join(f"lag({t}) OVER k AS p_{t}" for t in _TRACKED)
    diff_prev = " OR ".join(f"NOT {_eq('p_' + t, t)}" for t in _TRACKED)
    diff_c0 = " OR ".join(f"NOT {_eq('c0.' + t, 'e.' + t)}" for t in _TRACKED)
    return f"""
    WITH lb AS (SELECT batch_id, CAST(CAST(effective_at AS VARCHAR) || '+00' AS TIMESTAMPTZ) AS t
                FROM load_batches WHERE feed_name = 'subscription'),
    f AS (SELECT DISTINCT s.* FROM subscription_feed s JOIN lb USING (batch_id)
          WHERE s.customer_id IS NOT NULL AND s.product_code IS NOT NULL),
    ok AS (SELECT batch_id, customer_id, product_code FROM f GROUP BY ALL HAVING count(*) = 1),
    ev AS (SELECT f.*, lb.t FROM f JOIN ok USING (batch_id, customer_id, product_code) JOIN lb USING (batch_id)),
    c0 AS (SELECT * FROM subscription_dim WHERE is_active),
    c0k AS (SELECT customer_id, product_code, count(*) AS n FROM c0 GROUP BY ALL),
    e AS (SELECT ev.*, row_number() OVER k AS i, {lag}
          FROM ev WINDOW k AS (PARTITION BY customer_id, product_code ORDER BY batch_id)),
    act AS (
      SELECT e.*,
             CASE WHEN i = 1 THEN coalesce(c0k.n, 0) > 0 ELSE TRUE END AS has_prev,
             CASE WHEN i = 1 THEN EXISTS (SELECT 1 FROM c0 WHERE c0.customer_id = e.customer_id
                                          AND c0.product_code = e.product_code AND ({diff_c0}))
                  ELSE ({diff_prev}) END AS differs
      FROM e LEFT JOIN c0k USING (customer_id, product_code)),
    cls AS (SELECT *, NOT has_prev OR differs AS opens, has_prev AND differs AS closes FROM act),
    opened AS (
      SELECT x.*, (SELECT min(y.t) FROM cls y WHERE y.customer_id = x.customer_id
                   AND y.product_code = x.product_code AND y.batch_id > x.batch_id AND y.closes) AS close_t
      FROM cls x WHERE x.opens),
    first_close AS (SELECT customer_id, product_code, min(t) AS t FROM cls WHERE closes GROUP BY ALL)"""


_REPLAY_RESULT = f"""
    SELECT {", ".join("d." + c for c in _PAYLOAD.split(", "))}, d.effective_start,
           CASE WHEN d.is_active AND fc.t IS NOT NULL THEN fc.t ELSE d.effective_end END AS effective_end,
           CASE WHEN d.is_active AND fc.t IS NOT NULL THEN FALSE ELSE d.is_active END AS is_active
    FROM subscription_dim d LEFT JOIN first_close fc USING (customer_id, product_code)
    UNION ALL
    SELECT {_PAYLOAD}, t AS effective_start, coalesce(close_t, {_HIGH}) AS effective_end,
           close_t IS NULL AS is_active
    FROM opened"""


#: The subscription history after every subscription batch.
SUBSCRIPTION_HISTORY_REPLAY_SQL = _replay() + _REPLAY_RESULT

#: Per subscription batch of the replay: accepted keys per action and active rows afterwards.
SUBSCRIPTION_REPLAY_ACTION_COUNTS_SQL = _replay() + """,
    per_batch AS (
      SELECT batch_id, count(*) FILTER (WHERE NOT has_prev) AS new_keys,
             count(*) FILTER (WHERE has_prev AND differs) AS changed_keys,
             count(*) FILTER (WHERE has_prev AND NOT differs) AS unchanged_keys
      FROM cls GROUP BY batch_id),
    hist AS (""" + _REPLAY_RESULT + """),
    logb AS (SELECT batch_id, batch_kind, effective_at FROM load_batches WHERE feed_name = 'subscription')
    SELECT logb.batch_id, logb.batch_kind, logb.effective_at,
           coalesce(p.new_keys, 0) AS new_keys, coalesce(p.changed_keys, 0) AS changed_keys,
           coalesce(p.unchanged_keys, 0) AS unchanged_keys, 0 AS closed_missing,
           (SELECT count(*) FROM hist h, lb WHERE lb.batch_id = logb.batch_id
              AND h.effective_start <= lb.t AND (h.is_active OR h.effective_end > lb.t)) AS current_after
    FROM logb LEFT JOIN per_batch p USING (batch_id)"""

#: The backfill computes the replay's history in one pass.
SUBSCRIPTION_HISTORY_BACKFILL_SQL = SUBSCRIPTION_HISTORY_REPLAY_SQL

#: The report of the first subscription batch's merge.
SUBSCRIPTION_MERGE_REPORT_SQL = f"""
    WITH cs AS ({_CHANGE_SET}),
    a AS (SELECT count(*) FILTER (WHERE action = 'NEW') AS new_keys,
                 count(*) FILTER (WHERE action = 'CHANGED') AS changed_keys,
                 count(*) FILTER (WHERE action = 'NO_CHANGE') AS unchanged_keys FROM cs),
    b AS (SELECT * FROM subscription_feed WHERE batch_id = {_FIRST}),
    rep AS (SELECT customer_id, product_code FROM (SELECT DISTINCT * FROM b
            WHERE customer_id IS NOT NULL AND product_code IS NOT NULL) GROUP BY ALL HAVING count(*) >= 2),
    f AS (SELECT count(*) AS source_rows,
                 count(*) FILTER (WHERE customer_id IS NULL OR product_code IS NULL) AS null_key_rows,
                 count(*) FILTER (WHERE (customer_id, product_code) IN (SELECT (customer_id, product_code) FROM rep))
                   AS repeated_key_rows
          FROM b),
    d AS (SELECT count(*) AS rows_before FROM subscription_dim)
    SELECT CAST({_FIRST} AS BIGINT) AS batch_id, 'SUCCESS' AS status, f.source_rows, f.null_key_rows,
           f.repeated_key_rows, a.new_keys, a.changed_keys, a.unchanged_keys, d.rows_before,
           d.rows_before + a.new_keys + a.changed_keys AS rows_after
    FROM a, f, d"""
