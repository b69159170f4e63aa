"""loanbook: bank loan and deposit portfolio analytics as Spark DataFrame operators.

The package derives repayments, exposures, expected credit loss, risk-weighted
assets, transfer pricing, profitability and stress measures from monthly account
extracts; builds account, customer and capital marts; evaluates capital
scenarios; trains and assesses risk models with MLlib; and checks data quality,
drift and field lineage.

Layout:
    functions/  null-safe column expression helpers and hashing
    sources/    declared schemas, readers, ingestion and publishing
    operators/  DataFrame -> DataFrame business operators
    plans/      named end-to-end jobs over a folder of tables
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
