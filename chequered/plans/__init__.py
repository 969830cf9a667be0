"""The racing jobs: ingestion, reports, analytics and models."""
