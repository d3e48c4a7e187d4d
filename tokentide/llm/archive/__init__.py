"""Web archives: WARC files and an index for random access to individual captures."""
