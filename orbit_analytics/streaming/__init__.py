"""Structured Streaming jobs over landing element sets and download attempts."""
