"""Structured Streaming jobs that keep a warehouse up to date.

Each ``start_`` function returns its running query. ``every`` sets the trigger interval; with
``every=None``, the query processes all available data and stops. A restarted job resumes from its
checkpoint in the warehouse and applies each row exactly once.
"""
