"""Writers: files, tables and snapshots of the catalogue."""
