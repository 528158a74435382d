"""Spark SQL expression builders. Nothing here accesses a DataFrame or triggers a Spark job."""
