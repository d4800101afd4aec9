"""Idempotent jobs that write to a store. Each is safe to rerun or restart."""
