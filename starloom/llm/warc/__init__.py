"""Web archives (WARC, ISO 28500): writing them, making them seekable, and reading them in parallel."""
