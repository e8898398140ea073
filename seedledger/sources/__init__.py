"""Readers: landed tables, raw feed files and landed API pages."""
