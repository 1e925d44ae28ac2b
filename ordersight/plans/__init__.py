"""The analytical and maintenance jobs, grouped by business area."""
