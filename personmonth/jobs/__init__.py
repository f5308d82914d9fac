"""Batch jobs that run a plan, write its result and quarantine invalid input."""
