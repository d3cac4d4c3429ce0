"""tessera: a PySpark library for loading and refreshing a layered data warehouse.

Two warehouses are modelled:

* food delivery - relational tables and their trigger change log, document
  collections and REST resources are staged as text, modelled as a star schema
  and summarised in a monthly courier income mart;
* messenger - CSV exports are typed, modelled as a Data Vault and summarised in
  an age profile of the busiest chat groups.

Every operator is a function from DataFrames to DataFrames, so Catalyst plans
whole loads at once; the ``plans`` package chains them into full, incremental
and vault loads, and ``streaming`` runs the incremental staging as Structured
Streaming queries.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
