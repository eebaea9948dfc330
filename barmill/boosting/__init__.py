"""Gradient-boosted regression trees: distributed training and scoring."""
