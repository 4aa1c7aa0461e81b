"""Structured Streaming jobs. None uses a watermark: trips arrive months late, and bad timestamps can be years ahead."""
