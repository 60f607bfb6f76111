"""Neighbourhood-based recommenders for ``(user_id, artist_id, plays)`` rows."""
