"""Preparation of text corpora for language-model training.

Each module is one operator over a table of documents (or web pages): quality
rules, line and substring deduplication, near-duplicate detection, benchmark
decontamination, language identification, language-model scoring, secret
scans, main-text extraction and source mixing. Nothing else in the library
depends on this package.
"""
