"""Structured Streaming forms of loading, modelling and alerting."""
