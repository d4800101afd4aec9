"""Deterministic weather models fitted from aggregates."""
