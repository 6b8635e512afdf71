"""pitchline: Spark-native study of baseball scoring, game-time weather and over/under betting lines.

The package turns landed service replies (betting events, league schedules, box scores, odds snapshots,
hourly weather and venue lists) into analysis tables with DataFrame operators only:

* ``sources``    parse landed JSON replies against declared schemas and count rejected replies;
* ``functions``  column expressions (name normalisation, odds conversion, settlement, wind geometry);
* ``operators``  joins, as-of lookups, first-match selection, grouped statistics, features and models;
* ``plans``      end-to-end jobs that compose operators and write tables;
* ``streaming``  Structured Streaming variants of the ingest and pricing jobs.

Every public operator takes and returns a ``DataFrame``; nothing collects fact rows to the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
