"""Data sources and sinks: input tables, CSV exports, settings files and the warehouse."""
