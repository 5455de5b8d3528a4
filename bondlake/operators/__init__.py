"""DataFrame -> DataFrame operators: refine, summaries, quality reports, routing, topics, merges."""
