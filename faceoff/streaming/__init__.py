"""Continuous and batch-incremental maintenance of the games and standings tables."""
