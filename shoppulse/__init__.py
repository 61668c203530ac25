"""Batch and streaming analytics over the event logs of an online shop."""
