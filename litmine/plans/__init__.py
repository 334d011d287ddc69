"""End-to-end jobs: chains of operators over stored tables."""
