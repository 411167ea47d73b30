"""Structured Streaming jobs: fact feeds and live standings fed by arriving deliveries."""
