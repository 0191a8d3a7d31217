"""touchline: football match analytics on Apache Spark.

Scores players from on-ball events and team sheets (pass accuracy, duel, shot
and free-kick effectiveness, discipline, contribution, playing-time factors and
performance), both over archived tables and over a live JSON feed with
Structured Streaming.  Every job is a DataFrame -> DataFrame function built
from Spark's own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
