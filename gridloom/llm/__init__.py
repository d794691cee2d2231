"""Operators that prepare text, web pages, chats and embeddings as training data.

Each operator takes and returns DataFrames; `queries` applies them to stored tables. The rest of
gridloom does not depend on this package.
"""
