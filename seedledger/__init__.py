"""seedledger: a PySpark engine that harmonises plant-variety registers.

It reads raw register feeds (paged API payloads, CSV/JSON exports and records
rebuilt from document tables), maps each onto one 22-column catalogue schema
with provenance, infers missing countries from ordered rules, flags rows for
review, detects upstream changes and answers coverage, overlap and new-release
questions.  Everything is expressed as DataFrame -> DataFrame or
Column -> Column functions so that Catalyst plans the whole job.

Subpackages: ``functions`` (column helpers), ``sources`` (readers),
``operators`` (adapters, quality, reports, documents, changes), ``plans``
(build and refresh), ``sinks`` (writers), ``streaming`` (stream jobs);
``jobs`` runs each task over a folder of landed tables and ``sql`` holds
reference SQL for the simpler reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming", "sql",
           "schema", "session"]
