"""Incremental table maintenance from batch or streaming updates.

All writers are idempotent: replaying a batch after a restart has no effect.
"""
