"""The travel jobs: silver cleaning, gold answers, analytics, quality checks and ingest."""
