"""DataFrame building blocks: consolidation, summaries, rankings, series, models."""
