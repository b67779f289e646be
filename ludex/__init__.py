"""ludex: a Spark-native catalog analytics engine.

It lands a paged JSON catalog (a video-game catalog is the worked example) as
Parquet loads, chooses the newest finished load of each table, builds the
popularity pivots and the wide dashboard model, checks them, and answers the
search, ranking, paging and summary queries of the catalog screens, all as
DataFrame functions that Catalyst plans and Spark runs in parallel.

Sub-packages:

* ``ludex.sources``   reading catalog tables, the landing listing and API pages
* ``ludex.functions`` column expressions (JSON parsing, epochs, labels)
* ``ludex.operators`` reusable DataFrame operators (pivots, label lists,
  representative rows, paging, data checks, sketches, parent chains)
* ``ludex.plans``     the models and queries built from them
* ``ludex.streaming`` the Structured Streaming jobs
"""

__version__ = "0.1.0"
