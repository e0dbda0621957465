"""Keep large analytical tables up to date without rebuilding them, on Spark.

Sub-packages:

* ``sources`` - raw input tables, maintained Parquet targets and CSV seed loads;
* ``operators`` - row selection, the write strategies, schema drift,
  microbatches, maintenance, change sets and data checks;
* ``functions`` - column helpers such as surrogate keys;
* ``streaming`` - Structured Streaming landing and stream-fed tables;
* ``plans`` - the maintained tables of the e-commerce project, built from
  those pieces.
"""
