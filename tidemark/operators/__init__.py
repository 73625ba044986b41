"""Pure DataFrame transforms.  Nothing here writes; every function returns a
lazily evaluated DataFrame so that Catalyst can prune columns, push filters
into the scans and pick join strategies at run time."""
