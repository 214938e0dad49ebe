"""Jobs over a folder of input tables: each function takes ``(spark, tables_dir)`` and
returns the DataFrame the job produces. Jobs that replay stored data take as ``as_of``
the newest event time of the tick table, the moment that data was current."""
