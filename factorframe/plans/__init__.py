"""Jobs over a folder of tables, one function ``(spark, tables_dir)`` per report.

Each job reads the Parquet tables it names under ``tables_dir`` and returns a
DataFrame; nothing is collected except scalars such as the matrix shape.
"""
