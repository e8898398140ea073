"""Whole jobs: full build and refresh of the catalogue."""
