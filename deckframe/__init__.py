"""deckframe: Spark jobs for a collection of trading-card decklists.

The library turns landed HTTP responses and saved crawler files into stored
deck tables, resolves raw card names to catalog ids, and answers popularity,
search, similarity, data-quality and pipeline-health questions.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
