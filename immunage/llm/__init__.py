"""Preparation of text corpora for language-model training.

Each module is one operator over a table of documents (or vectors): removing copies, detecting
languages, tokenising, hiding personal data, mixing sources, scoring toxicity, scanning for
secrets and dealing documents into shards.  Operators take DataFrames with configurable column
names and return DataFrames; ``queries`` applies them to a folder of tables.
"""
