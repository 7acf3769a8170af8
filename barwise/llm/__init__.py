"""Operators that turn a crawl of text documents into language-model training data.

Every module holds one operator and its query function. A document table has the columns
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; operators read only the columns they
need, so further columns of any name do no harm. Nothing else in the library imports this
package.
"""
