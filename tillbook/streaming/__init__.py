"""Structured Streaming refreshes of the bronze, silver and gold tables."""
