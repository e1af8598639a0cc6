"""Structured Streaming jobs. Each blocks while running and resumes from its workspace checkpoint."""
