"""Write-based jobs over replicas: initial load, merges, restarts, the load
ledger and maintenance.  Each job runs a fixed number of Spark actions,
whatever the number of partitions it touches."""
