"""gridlake: a Spark warehouse for half-hourly grid demand and carbon-intensity feeds.

Layers: raw payloads are decoded and landed day by day (``sources``), typed,
validated, deduplicated and merged into keyed silver tables (``plans.silver``),
joined to a calendar into gold tables (``plans.gold``), checked by declarative
quality rules (``operators.quality``) and served as report DataFrames
(``plans.reports``, ``plans.analytics``). ``jobs`` runs each of these over a
folder of input tables; ``streaming`` keeps the same tables current from streams.
"""

__all__ = ["schemas"]
