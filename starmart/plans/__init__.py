"""Warehouse jobs: star builders, marts, reports, analytics, quality checks and refreshes."""
