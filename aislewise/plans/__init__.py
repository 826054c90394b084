"""Recommender pipeline stages composed from operators, and their materialized intermediates."""
