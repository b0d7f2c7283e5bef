"""skyloom: airline fare, travel, people-record, crawl and warehouse jobs on Spark.

Every public job is a function from DataFrames (or a data folder) to a
DataFrame.  Sub-packages:

* ``sources``   – table readers, XML fragment parsing, XML document writing.
* ``functions`` – column expressions shared by the jobs.
* ``operators`` – reusable distributed building blocks (validity join,
  exact median, frontier loops, connected components, allocation rounds,
  constraint checks).
* ``plans``     – the domain jobs composed from the above.
* ``streaming`` – Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
