"""Reusable DataFrame operators: keyed collapse and upsert, top-k, deletes, comparison."""
