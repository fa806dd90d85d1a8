"""Data sources and sinks: message topics, catalog tables and input datasets."""
