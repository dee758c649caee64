"""Data sources and sinks: input feeds, stored tables, SQL databases and HTTP services."""
