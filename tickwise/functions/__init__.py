"""Column expressions shared by the operators. All are Spark built-ins except the Avro
decoder, an Arrow-batched helper for the one job built-ins cannot express."""
