"""orderlake: order data at table scale on Spark.

Nested food orders (an order holds an ordered list of lines, a line may
hold a product) are ingested from JSON, validated, given their creation
defaults, totalled, stored as Parquet, listed, looked up, nested and
flattened, checked and exported -- all with DataFrame, Spark SQL and
Structured Streaming operations.
"""

__version__ = "0.1.0"
