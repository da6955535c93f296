"""Resumable, idempotent multi-step pipelines."""
