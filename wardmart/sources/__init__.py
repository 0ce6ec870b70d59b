"""Data sources and sinks: schemas, input tables, landing files and versioned tables."""
