"""Structured Streaming jobs over deals arriving as files; see :mod:`salesdesk.streaming.deals`."""
