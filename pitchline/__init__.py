"""pitchline: football-league analytics on Apache Spark.

The library turns raw match, team, player and attribute-snapshot tables into
curated tables, profiles the raw data for missing values and key problems, and
answers questions about wins, goals, player consistency and squad strength.
Every job is a plain DataFrame plan, so Catalyst and the cluster decide how it
runs.
"""

__version__ = "0.1.0"
