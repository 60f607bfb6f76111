"""Distance joins on ``(id, vector)`` points that avoid a cross join."""
