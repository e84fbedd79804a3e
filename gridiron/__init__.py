"""College-football box-score analytics on Spark.

Flattens nested box scores into stat lines, totals them per team-game and
per player-season, publishes the season marts and derives receiver profiles.
"""

__version__ = "0.1.0"
