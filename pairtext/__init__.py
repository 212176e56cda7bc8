"""pairtext: Spark jobs for corpora of paired texts (articles and their summaries).

The library cleans and tokenizes text, computes hashed TF-IDF features per field and
dataset split, publishes and reloads feature files, checks data quality, and fits,
scores and evaluates summary models, all as DataFrame, SQL and MLlib jobs that keep
the data distributed.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
