"""hearth: a Spark library for analysing a second-hand housing market.

The library turns raw scraped listing pages, asking-price events, signed
deals, buyer inquiries and agent records into clean tables and market
reports.  Everything is expressed with Spark DataFrames so that the same
code runs on a laptop and on a large cluster:

* ``hearth.sources``   reading and writing tables (Parquet, CSV, JSON lines)
* ``hearth.functions`` column expressions (text parsing, JSON fields, words)
* ``hearth.operators`` reusable DataFrame -> DataFrame analysis operators
* ``hearth.plans``     the market jobs and reports built from them
* ``hearth.streaming`` Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
