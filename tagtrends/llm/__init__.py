"""Preparation of training text: duplicates, leaks, quality, mixing and token files."""
