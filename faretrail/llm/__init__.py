"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents (`doc_id`, `text`, ...):
language identification, near-copy grouping, benchmark decontamination, private
data, sequence packing, quality, toxicity, repeated passages, fingerprints and
URL rules. `queries` applies each to a folder of tables.
"""
