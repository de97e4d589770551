"""Reusable DataFrame operators: comparison, ranking, sampling, states, diffs."""
