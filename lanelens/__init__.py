"""Spark-native analytics for five-against-five match data.

The library turns a raw match dump and per-player statistics into player
positions and win rates.  Position is not recorded in the data: it is the
rank of a weighted performance score among the five members of a team.
Every operator is a DataFrame -> DataFrame function built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole job.

Layout:

* ``lanelens.sources``   - table, text, CSV and JDBC readers and writers
* ``lanelens.functions`` - column expressions (roster JSON, outcome, score, text)
* ``lanelens.operators`` - DataFrame operators (dedupe, roster, teams, win rates)
* ``lanelens.plans``     - end-to-end jobs over a folder of tables
* ``lanelens.streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
