"""ledgerstar: a PySpark library that turns raw bank-transaction feeds into a star schema.

Layers: landing JSON Lines and CSV extracts -> typed raw rows (Bronze) -> cleaned, deduplicated
rows (Silver) -> a calendar, four hash-keyed dimensions and a transaction fact (Gold) -> a
cumulative published star kept current by load-once, insert-only, atomic-replace and upsert loads.

Subpackages:
    functions  column expressions (keys, parsing, dates)
    sources    readers and writers (CSV, JSON Lines, Parquet layers, JDBC warehouse)
    operators  DataFrame -> DataFrame building blocks (batching, cleaning, modelling, joins, loads)
    plans      whole jobs and reports over a folder of tables
    streaming  Structured Streaming forms of the landing intake
"""

__version__ = "0.1.0"
