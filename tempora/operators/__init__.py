"""DataFrame operators of Type 2 history maintenance.

Each operator takes and returns DataFrames and uses only built-in functions,
so Catalyst can prune columns, push filters to the scan and pick join
strategies.
"""
