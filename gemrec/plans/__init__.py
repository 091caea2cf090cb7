"""End-to-end jobs: training, serving, and one ready-to-run job per query."""
