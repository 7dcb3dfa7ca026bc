"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents, pages or
conversations: filtering, deduplication, pseudonymisation, archiving,
decontamination, scoring, packing and chat rendering. ``queries`` applies
them to whole tables.
"""
