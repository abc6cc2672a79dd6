"""End-to-end jobs: the reporting pipeline, its validation checks, and incremental maintenance of its tables."""
