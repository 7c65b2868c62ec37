"""The securities pipeline and its jobs: staging, mapping, mart, validation,
results-history analytics, feed and classification jobs, and the master."""
