"""streamstats: event-stream ingestion and analytics on Spark DataFrames.

The package reads message topics archived as record tables, captured feed
files, landed text files and paged issue-listing responses; it classifies,
filters and reshapes JSON events; keeps running and tumbling-window counts
with explicit late-data rules; and delivers results to topic archives,
document indexes and relational tables with replay-safe upserts and
dead-letter routing.

Sub-packages:

* ``functions`` - Column expressions (JSON typing, instants, windowed keys, term matching).
* ``sources``   - readers that turn stored inputs into DataFrames.
* ``operators`` - DataFrame-to-DataFrame transformations; batch and streaming alike where Spark allows.
* ``sinks``     - idempotent writers: topic archives, document indexes, JDBC upserts.
* ``streaming`` - Structured Streaming jobs built from the operators.
* ``plans``     - named end-to-end jobs of the form ``job(spark, data_dir) -> DataFrame``.
"""

from streamstats.session import configure, work_dir

__all__ = ["configure", "work_dir"]
