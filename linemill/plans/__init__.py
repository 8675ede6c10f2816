"""Whole jobs: read line files, run a workload, write its text outputs."""
