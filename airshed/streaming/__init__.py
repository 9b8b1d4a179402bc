"""Incremental jobs: daily means kept current as readings land, and forecast reuse."""
