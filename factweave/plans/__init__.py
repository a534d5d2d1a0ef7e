"""Query plan utilities shared by all jobs: lineage truncation, skew-tolerant joins and windows."""
