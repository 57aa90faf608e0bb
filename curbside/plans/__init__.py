"""Composed jobs: the load pipelines, the eight reports and further analyses."""
