"""DataFrame -> DataFrame operators of the catalogue workload."""
