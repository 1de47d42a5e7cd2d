"""Readers for the retail inputs and helpers for stored tables."""
