"""starforge: a retail sales star schema on Spark.

Customers arrive as credit-bureau XML reports and sales as CSV files. The
library flattens and cleans them, loads a customer and a product dimension
with stable surrogate keys and placeholder members, builds the sales fact with
exact decimal measures, writes the tables as Parquet and answers sales
reports over them. Every step is a DataFrame operator built from Spark's
built-in expressions.
"""

__version__ = "0.1.0"
