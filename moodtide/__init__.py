"""moodtide: forum sentiment against hourly crypto prices, as Spark jobs.

The package turns landed exchange candles and forum posts into hourly
per-asset tables, joins baseline classifier and persona scores, measures how
well each score predicts forward returns, flags anomalies and compacts
overlapping hourly snapshots, all as DataFrame-to-DataFrame functions that
handle every asset in one plan.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
