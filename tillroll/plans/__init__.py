"""Composed jobs: the full reports and the incremental daily refresh."""
