"""Models trained on warehouse data: no-shows, visit forecasts, pricing, segmentation and matching.

Each model first aggregates its training rows into weighted summaries in Spark, so iterative
fitting does not rescan the data.
"""
