"""Association rules and interpretable classification rules."""
