"""Outlier detectors for ``(id, vector)`` rows. All detectors preserve any other input columns."""
