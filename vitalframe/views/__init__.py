"""The integrated daily view, its variants and its incremental refresh."""
