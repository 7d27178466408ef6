"""Prepare a text corpus for training language models: filter, deduplicate, tokenise, format and pack it.

Documents are rows with a long `doc_id` and a string `text`. Each operator reads only its documented
columns, so other columns may have any name. `queries` applies each operator to a directory of tables.
"""
