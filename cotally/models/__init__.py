"""Trained models, each stored as a set of tables that can be loaded without retraining."""
