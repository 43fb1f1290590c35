"""hirelake: job postings landed as files -> one typed Parquet posting table,
and the analyses run on it, built on PySpark.

Packages:

* ``functions`` - field extractors as native Column expressions;
* ``sources`` - landing-folder readers (batch and streaming) and stored tables;
* ``operators`` - extraction projections, decoding, reports, skills, clusters,
  validation and learned models;
* ``streaming`` - Structured Streaming jobs over landed files and postings;
* ``plans`` - end-to-end jobs: ingest, catalog, report and stream runners.
"""

__version__ = "0.1.0"
