"""Structured Streaming jobs that process the edit feeds between seasons."""
