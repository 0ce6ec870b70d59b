"""Batch jobs that write to a warehouse. Each is safe to interrupt at any point and rerun."""
