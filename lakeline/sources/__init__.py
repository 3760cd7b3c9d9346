"""Readers: files, catalog tables, JDBC, wide-column stores, message logs and streams."""
