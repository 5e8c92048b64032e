"""Data sources and sinks: landing areas, tables, topics, databases and snapshots."""
