"""Readers that turn raw line files into typed tables, with their rejects."""
