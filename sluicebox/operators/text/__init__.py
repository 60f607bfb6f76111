"""Email parsing, term statistics, entity extraction, topic modeling and document similarity."""
