"""Insurance eligibility pipeline on Spark.

Lands CSV and JSON feed files into append-only bronze stores, cleans and upserts
them into validated (silver) tables, decides APPROVE / REFER / REJECT per customer
and product family with a JSON explanation, publishes role-masked copies and loads
a reporting star schema from the eligibility log.  Every step is a DataFrame plan
so Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
