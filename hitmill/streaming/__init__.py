"""Structured Streaming jobs. Each can be stopped and resumed from its checkpoint."""
