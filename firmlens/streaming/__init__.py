"""Incremental and streaming maintenance of results."""
