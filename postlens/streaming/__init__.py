"""Structured Streaming versions of the curation, scoring and counting jobs.

Each function starts a query on a streaming DataFrame and returns it. When restarted with the same
checkpoint location, a query resumes with exactly-once semantics. By default, it processes the
available data and stops. Set ``every`` to a trigger interval, such as ``"5 minutes"``, to keep it
running.
"""
