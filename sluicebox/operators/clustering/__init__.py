"""Clustering of ``(id, vector)`` points using Euclidean distance."""
