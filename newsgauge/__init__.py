"""newsgauge: audience-engagement analytics for news article feeds on Apache Spark.

The library profiles and cleans a feed of crawled articles, ranks publishers by
reactions, comments and shares, compares top and other articles with Welch
tests, box statistics, correlations and densities, finds the leading words and
phrases in headlines, and scores article text for emotion and polarity against
caller-supplied word lists.  Every operation takes and returns Spark DataFrames
so that Catalyst plans and runs the work on a cluster.

Layout:

* ``sources``    -- readers for the article feed (Parquet, gzip CSV) and word lists
* ``functions``  -- column expressions (tokenizer, flags, t distribution)
* ``operators``  -- reusable DataFrame operators (profiling, reshaping, ranking,
                    quantiles, box statistics, tests, text joins)
* ``plans``      -- the analyses and the whole jobs built from the operators
* ``streaming``  -- Structured Streaming versions of the feed-maintained reports
"""

__version__ = "0.1.0"
