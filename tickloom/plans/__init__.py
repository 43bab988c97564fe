"""Skew-tolerant strategies for distributing ordered, pairwise and iterative computations across a cluster."""
