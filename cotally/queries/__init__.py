"""Built-in queries over a data directory containing the tables in `cotally.sources.tables`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write data also accept an
`output` directory; by default, their output is kept under the checkpoint directory until the
application ends. Each companion `<module>_sql` module defines equivalent DuckDB SQL for the tests.
"""
