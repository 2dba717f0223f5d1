"""Read landed data with explicit schemas and parse the raw feeds into typed rows."""
