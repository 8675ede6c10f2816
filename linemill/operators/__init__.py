"""DataFrame operators for the five workloads and their reports."""
