"""Batch jobs that write to a lake. All are idempotent and safe to rerun after an interruption."""
