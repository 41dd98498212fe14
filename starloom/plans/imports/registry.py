"""The customer registry table in a SQL database."""

from pyspark.sql import DataFrame, SparkSession

COLUMNS = ("numero_cliente", "nome", "cognome", "data_nascita", "regione_residenza")
