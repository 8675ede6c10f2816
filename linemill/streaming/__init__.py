"""Structured Streaming versions of the workloads over arriving line files."""
