"""Listing analytics on Spark.

Turns stored web pages of a book catalogue and a used-car ad site (or their
raw CSV / JSON exports) into typed, deduplicated tables, keeps a load log, and
computes the dashboard numbers: headline figures, rankings, medians,
histograms, density curves and box-plot statistics. Feedback-form responses
are validated and scored in batch or as a stream.

Subpackages: ``functions`` (column expressions and the per-page HTML helper),
``sources`` (table and export readers), ``operators`` (reusable DataFrame
transformations), ``plans`` (the jobs, one function per query taking
``(spark, folder)``), ``streaming`` (Structured Streaming jobs).
"""
