"""Data sources and sinks: input tables, page files, scratch storage and the warehouse."""
