"""Company master data: record clusters, one golden record per cluster, and stable IDs."""
