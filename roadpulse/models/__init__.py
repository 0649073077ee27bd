"""Boosted regression trees: training, prediction, persistence, validation and feature importance."""
