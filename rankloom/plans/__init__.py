"""Iterative rank computation and the file-to-file jobs built on it."""

from rankloom.plans.propagation import LinkGraph, link_ranks, link_rank_step, rank_history

__all__ = ["LinkGraph", "link_ranks", "link_rank_step", "rank_history"]
