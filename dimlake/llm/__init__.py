"""Preparing text corpora for language-model training.

Language identification, repeated-line and repeated-passage removal,
near-duplicate detection for texts and embeddings, benchmark decontamination,
licence scans, URL filters, sequence packing and seekable web archives.

Each operator is a function over DataFrames with column names and limits as
parameters.  The ``*_report(spark, root)`` functions apply them to the tables
under ``root``.
"""
