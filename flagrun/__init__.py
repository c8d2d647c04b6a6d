"""flagrun: capture-the-flag match analytics on Spark.

Decoded match logs (rosters, flag timelines, pop positions, maps) go in;
flag possessions, play counters, per-match box scores, career and per-map
reports, and profile ratings come out.  Every job is a lazy composition of
DataFrame transforms keyed by match, player or map, so Catalyst plans the
scans, shuffles and joins.
"""

from flagrun.rules import Rules

__all__ = ["Rules"]
