"""Operators that turn a crawl into training data for language models.

Each operator is a DataFrame transformation in its own module, and :mod:`rowlog.llm.jobs` applies
them to stored tables. The rest of the library does not depend on this package.
"""
