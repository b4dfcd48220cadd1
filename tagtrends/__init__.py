"""tagtrends: hashtag-trend analytics over archives and streams of JSON status messages.

Messages are parsed, their hashtags extracted and normalised, counted per time window,
ranked, and stored as an append-only history of minute cells that dashboards query.
Everything runs as Spark DataFrame jobs so the same code scales from a laptop to a cluster.
"""

from tagtrends.session import configure, work_path

__all__ = ["configure", "work_path"]
