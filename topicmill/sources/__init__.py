"""Data sources and sinks: declared tables, published snapshots and directory trees of post files."""
