"""gridstat: American-football play-by-play and schedule analytics on Spark.

The package turns raw play records, schedule versions, venue and franchise
tables into per-team, per-game metrics, condition panels (international,
Thursday and away games) and travel views, for every team and season in one
job.  Everything is written with the DataFrame API so Catalyst can push
filters into the scans, prune columns and pick join strategies.

Layout:
    sources/    declared schemas, readers and writers (Parquet, CSV, era files)
    functions/  column expressions: flags, labels, distances, NaN handling
    operators/  reusable DataFrame-to-DataFrame steps (metrics, versions, checks)
    plans/      end-to-end jobs built from the operators
    streaming/  incremental versions of the jobs on Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
