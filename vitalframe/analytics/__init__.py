"""Per-user and population-level reports on health signals."""
