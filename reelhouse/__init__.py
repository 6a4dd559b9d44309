"""reelhouse: a media-service warehouse built from Spark DataFrame jobs.

Raw registration, catalog, playback, subscription and advertising feeds are
landed as text (Bronze), cleaned into a normalised model (Silver), modelled as a
star schema (Gold), summarised into stored aggregates (marts) and audited.
Every job is a function from DataFrames to a DataFrame; I/O stays at the edges
(``reelhouse.sources``) so Catalyst sees one declarative plan per job.

Subpackages:

* ``functions`` - column expressions: text grammar, timestamp reading,
  cleansing rules and exact rounding.
* ``operators`` - table-level building blocks: key assignment, upserts,
  interval attribution, wildcard substring matching, constraint checks.
* ``sources``   - feed schemas, landing, the table store and session setup.
* ``plans``     - the warehouse jobs: Silver, Gold, marts, audit, reports and
  the end-to-end pipelines.
* ``streaming`` - Structured Streaming versions of the session and daily jobs.
"""

__version__ = "0.1.0"
