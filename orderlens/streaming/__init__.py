"""Incremental and streaming maintenance of the order analyses."""
