"""Detection and removal of exact duplicates, near-duplicates and repeated passages."""
