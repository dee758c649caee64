"""PySpark jobs for relational tables, JSON documents and labelled time series."""
