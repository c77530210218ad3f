"""End-to-end batch jobs that read sources, apply operators and publish results. Each can be rerun safely."""
