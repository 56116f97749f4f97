"""Named jobs: each reads a folder of order tables and composes operators into one result."""
