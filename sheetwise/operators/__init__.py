"""DataFrame-in, DataFrame-out operators.

Each operator takes DataFrames and column names and returns a lazy DataFrame;
nothing is collected to the driver.  They compose with ``DataFrame.transform``.
"""
