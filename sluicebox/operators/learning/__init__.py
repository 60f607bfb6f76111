"""Supervised learning, model selection and evaluation."""
