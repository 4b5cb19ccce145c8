"""Jobs over a data folder: each function takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one Parquet table per name (``order_lines.parquet``, ...).
The jobs wire the readers to the operators with the parameters each business
question needs; the operators hold the logic.
"""
