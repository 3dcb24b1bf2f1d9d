"""larder: surplus-food donation analytics on Spark.

Providers (donors) list food, receivers claim listings. The package loads
spreadsheet batches into four stored tables with cleaning and constraint
checks, answers a catalog of supply and demand reports, searches donations and
contacts, and adds or removes listings in bulk. Every job is a DataFrame plan,
so Catalyst and adaptive execution choose the physical strategy.
"""

from larder.schema import SPECS, TABLE_ORDER, Tables, TableSpec

__all__ = ["SPECS", "TABLE_ORDER", "Tables", "TableSpec"]
