"""Fraud models: feature preparation, forests, boosted trees, validation and the model store."""
