"""Preparing training text: quality rules, de-duplication, privacy, licences, tokens and chat.

Every operator takes DataFrames (``documents``: doc_id, text, lang, source;
``conversations``: conv_id, turn, role, text) and returns a DataFrame; each
module also holds the job that applies its operator to a folder of tables.
"""
