"""Readers and writers: source folders, catalog tables, JDBC, statistical-package files."""
