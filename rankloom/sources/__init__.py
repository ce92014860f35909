"""Readers and writers for graph, state and rank text formats."""
