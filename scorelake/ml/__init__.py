"""Preprocessing, model training, explanation and run tracking."""
