"""Preparing text corpora for training language models.

Each module holds one operator: scoring, searching, repairing, matching,
packing or counting whole tables of documents, vectors, chats or pages.
``queries`` applies them to a folder of tables. Nothing outside this
subpackage imports it.
"""
