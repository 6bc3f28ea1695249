"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation over a table of documents or web pages;
``jobs`` applies them to whole tables.
"""
