"""End-to-end pipelines: the nightly lake run with its audit trail, and the dashboard releases."""
