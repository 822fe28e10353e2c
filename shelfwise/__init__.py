"""shelfwise: a Spark-native book-catalogue engine.

It lands paged volume-search responses, flattens and cleans them into a
typed ``books`` table, keeps that table up to date, and answers catalogue
questions (publishers, authors, formats, prices, page counts, ratings) as
lazy DataFrame operators that run unchanged on a laptop or a large cluster.

Layout:

* ``functions``  Column -> Column building blocks (text scrubbing, lenient
  typing, case- and accent-insensitive keys).
* ``sources``    readers for the landed tables and JSON pages, page
  planning and fetching, the JDBC connector.
* ``operators``  DataFrame -> DataFrame operators: flattening, first-arrival
  dedup, catalogue questions, maintenance, keyword statistics, graph,
  approximate and learned operators.
* ``plans``      jobs that chain sources, operators and sinks; each takes a
  SparkSession and the folder holding the input tables.
* ``streaming``  Structured Streaming versions of the loads and the hourly
  keyword counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
