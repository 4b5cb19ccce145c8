"""sheetwise: spreadsheet question answering as Spark jobs.

Uploaded CSV files and workbooks are parsed on executors into record rows,
profiled, type-cleaned, queried with the DataFrame API or Spark SQL, turned
into text documents and chunks, embedded, searched by vector similarity, and
used to answer whole tables of natural-language questions.

Subpackages:

* ``functions``  column expressions (money and integer parsing, text rendering,
  vector math, SQL extraction from model replies)
* ``sources``    table readers, the upload scanner, CSV and XLSX decoders, sinks
* ``operators``  DataFrame-in, DataFrame-out operators
* ``plans``      jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming versions of the ingest and answer jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
