"""Structured Streaming jobs. Each job stores its checkpoint and tables under its own root directory."""
