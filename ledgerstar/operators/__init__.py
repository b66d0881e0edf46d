"""DataFrame -> DataFrame building blocks. Operators take column names, so they work on any
table; only ledgerstar.plans and the bank schemas know the transaction columns."""
