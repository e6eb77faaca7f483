"""Runnable jobs and named queries built from the operators."""
