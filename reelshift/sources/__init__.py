"""Reading source tables, the snapshot table store and scratch results."""
