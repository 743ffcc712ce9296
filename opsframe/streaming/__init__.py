"""Streaming jobs. Each keeps its tables equal to what the equivalent batch job would compute from the input so far.

Late rows are never dropped: watermarks, where used, only drive timers or route rows to a table-backed fallback
path. Spark's state store holds deduplication ids and running counts. Results are stored in keyed tables, to which
each micro-batch appends only the changed rows.

Every `start_*_stream` function takes any streaming DataFrame and returns the started query.
"""
