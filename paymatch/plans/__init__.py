"""End-to-end jobs: ingestion pipelines and the reports built on the feeds."""
