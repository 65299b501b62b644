"""pairgraph: link-prediction features for citation networks, as Spark DataFrame jobs.

Papers are nodes with text; pairs of papers are candidate links.  The library cleans and
tokenizes paper text, computes pair features (word overlaps, character similarities, year
gap, common neighbours, triangles, PageRank), ingests raw pair files and paper feeds in batch
and as streams, ranks features by a chi-squared test and trains a link classifier.

Subpackages:
  sources    table schemas and parsers for raw pair lines and CSV paper records
  functions  column expressions (tokenizing, overlaps, similarities, id parsing, statistics)
  operators  DataFrame-to-DataFrame operators (cleaning, graph, features, selection, model)
  plans      runnable jobs taking (spark, data_dir)
  streaming  Structured Streaming jobs with checkpointed, restartable progress
"""
