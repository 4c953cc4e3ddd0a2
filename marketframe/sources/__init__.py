"""Readers for landed data, and atomic writers that never expose partial results."""
