"""DataFrame-to-DataFrame operators of the sentiment workload."""
