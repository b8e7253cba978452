"""Relational operators on telemetry: distributed ordered scans, filters, alignment and statistics."""
