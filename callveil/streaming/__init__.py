"""Structured Streaming jobs.

Each `start_*` function returns a running query. By default it processes the available data and stops; pass
`every="1 minute"` to keep it running. When restarted with the same outputs, it resumes without losing or duplicating
rows. No job uses a watermark, because late rows may contain personal data.
"""
