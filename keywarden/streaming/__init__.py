"""Streaming key validation. Every job can be safely stopped and restarted at any point."""
