"""Expected-result SQL for the streaming jobs, as written for DuckDB."""

_ATTRS = ("customer_name", "address", "city", "state", "zip_code", "email")

#: Per customer, the winning row of the greatest batch holding the key.
CUSTOMER_FEED_STREAM_LATEST_SQL = f"""
    SELECT * FROM customer_feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC, last_updated_at DESC NULLS LAST,
                               {", ".join(f"{a} DESC NULLS LAST" for a in _ATTRS)}) = 1"""
