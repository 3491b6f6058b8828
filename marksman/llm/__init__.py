"""Cleaning steps for text that will train a language model.

Every module holds one operator on ``doc_id`` / ``text`` rows (or web pages);
``queries`` applies them to the tables of a folder.
"""
