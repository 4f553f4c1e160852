"""Web-analytics jobs on Spark.

The package turns a multi-tenant page-view log, per-material reading traces
and crawled daily text files into reports:

* search terms that bring visitors to each tenant, per 14:00-to-14:00 report
  day, both whole and segmented against a dictionary table;
* engagement scores from per-page dwell times, averaged per search tag;
* identical-line counts of crawled daily files;
* browser tokens and families from user agents.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and combines aggregates before shuffling.  ``pagewise.plans`` composes them into
the named queries; ``pagewise.sinks`` writes rerun-safe outputs;
``pagewise.streaming`` keeps the same results current from streams.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
