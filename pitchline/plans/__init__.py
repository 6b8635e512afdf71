"""End-to-end jobs: compositions of operators over the landed feeds, and the steps that write tables."""
