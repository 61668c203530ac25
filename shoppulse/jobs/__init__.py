"""Resumable jobs that read logs from a source path and write tables to an output directory."""
