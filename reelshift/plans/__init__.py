"""The jobs, each a function of ``(spark, source, ...)`` that returns a DataFrame.

- ``migrate``: typed keyed targets from the source tables, all at once or resumed.
- ``derived``: the customer list and the rental counts per title and per category.
- ``reports``: the standing reports and their source-side twins.
- ``basics``: single building blocks (filters, joins, aggregates, top-k, conversions).
- ``mutations``: keyed updates and inserts, a store opening, deletes and cascades.
- ``checks``: key validation, orphans, residuals, read-backs and reconciliation.
- ``export``: the fixed-width text export.
- ``runs``: the report suite and the end-to-end run.
"""
