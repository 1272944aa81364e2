"""Structured Streaming versions of the reports, fed by session or claim rows as they are entered."""
