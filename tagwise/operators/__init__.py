"""Batch and live operators: DataFrame-to-DataFrame functions."""
