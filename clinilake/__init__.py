"""Clinic revenue and provider-performance analytics on Apache Spark.

The package turns raw exports of an outpatient clinic operator (provider
roster, patient visits, insurance claims, region lookup and a roster change
feed) into enriched silver relations, gold revenue marts, data-quality
reports and a Type 2 history of the provider roster.  Every operator is a
plain function over DataFrames, so Catalyst plans each mart as one query.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
