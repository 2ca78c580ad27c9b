"""Read input tables and feeds, and persist results and models to shared storage."""
