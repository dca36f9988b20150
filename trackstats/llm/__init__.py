"""Operations of a training-data pipeline over a table of documents.

Each module holds one operator, DataFrame in and DataFrame out;
:mod:`trackstats.llm.queries` applies them to whole tables with their
production parameters. Nothing else in the library imports this package.
"""
