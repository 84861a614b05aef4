"""Readers that turn a site's posts into the canonical question and answer rows.

* :mod:`tagpulse.sources.dump` parses a raw ``posts.xml`` dump (one ``<row/>``
  per line), setting unreadable lines aside instead of failing the job.
* :mod:`tagpulse.sources.tables` adapts posts that were already loaded into
  typed tables (``question_posts``, ``answer_posts``).
"""
