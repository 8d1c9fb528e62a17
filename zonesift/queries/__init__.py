"""Built-in queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use scratch space; the jobs in ``zonesift.plans`` take persistent output paths.
Where a query can be expressed in SQL, a constant named after it holds a straightforward DuckDB reference
implementation. The tests compare the results of the two.
"""

from datetime import datetime

# Default as-of timestamp for the queries.
AS_OF = datetime(2024, 2, 1)
