"""Structured Streaming jobs: shipment lines and entry reports arriving as files."""
