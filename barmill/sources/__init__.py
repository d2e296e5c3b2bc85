"""Data sources and sinks: the price API, stages, logs and tables."""
