"""Structured Streaming flows with saved read positions, derived tables and run logs."""
