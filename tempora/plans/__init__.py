"""End-to-end jobs: merges, replays, reports and the queries built on them."""
