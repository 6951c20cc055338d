"""Live review scoring with Structured Streaming."""

__all__ = [
]
