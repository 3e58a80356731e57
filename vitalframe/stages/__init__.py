"""Individual stages of the nightly run, exposed as queries for tracing row lineage."""
