"""Structured Streaming jobs. No job sets a watermark, so late data always updates past results."""
