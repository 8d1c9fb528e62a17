"""Structured Streaming jobs over landing folders.

Each job processes all files that have landed since its last run, stores its checkpoint and tables in a dedicated
folder, and returns its cumulative result. Late data is included, and results are unaffected by arrival order,
micro-batch boundaries, duplicate deliveries and restarts.

To support arbitrarily late data, jobs retain their history, either by key in Spark's state store or by day in tables.
Each micro-batch reads only the affected keys and days, so its cost does not grow with the history.
"""
