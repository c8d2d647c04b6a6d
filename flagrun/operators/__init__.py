"""DataFrame -> DataFrame jobs: matches, timelines, possessions, credits, reports."""
