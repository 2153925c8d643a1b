"""Data sources and sinks: input tables, topics, the spool directory and persisted tables."""
