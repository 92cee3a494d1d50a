"""Fraud models: features, training, persistence, evaluation and scoring."""
