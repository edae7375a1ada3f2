"""Data quality jobs: reconciliation, quality gates, profiling and root cause analysis."""
