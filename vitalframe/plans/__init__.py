"""API request planning for regular runs and backfills."""
