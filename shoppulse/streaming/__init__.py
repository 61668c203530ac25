"""Shared Structured Streaming infrastructure: options, checkpoints and micro-batch state."""
