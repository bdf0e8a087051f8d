"""tickertone: Spark jobs that put share prices beside social-media sentiment.

The package is a set of DataFrame-to-DataFrame transforms, grouped as

* ``sources``   - readers that turn landed raw inputs (topic records, quote
  snapshots, end-of-day rows, exchange feeds, post archives, dimensions) into
  typed DataFrames;
* ``functions`` - column expressions (text cleaning, number parsing, local
  time parts, lexicon scoring, date reading);
* ``operators`` - relational building blocks (mention tagging, top-n per
  group, roll-ups, market boards, screens, calendars, graph clustering);
* ``plans``     - the named jobs, each a function of ``(spark, root)`` that reads
  the tables under ``root`` and returns its result DataFrame;
* ``streaming`` - Structured Streaming forms of the jobs that run on live data;
* ``sinks``     - idempotent writers (dynamic partition overwrite, checkpointed
  streams).

Everything runs as native Spark expressions; no job sends rows through the
driver or a row-at-a-time Python function.
"""

__version__ = "0.1.0"
