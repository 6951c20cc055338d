"""reviewlens: business-review analytics on Spark.

Plain functions from DataFrames to DataFrames that clean and publish raw
business, user, review and tip tables, report on ratings, places,
categories, user cohorts and yearly trends, prepare review text, train
MLlib models, recommend businesses and score a live review stream.

Layout:

* ``sources``   fixed schemas, table loading and file readers/writers
* ``functions`` column expressions shared by the jobs (dates, attribute
                literals, category lists, tokens, seeded hashes)
* ``operators`` reusable DataFrame operators (global ordered index,
                skew-safe rank within a group, token lookups)
* ``plans``     the jobs themselves
* ``streaming`` the live review splitter and scorer
* ``runs``      one ready-to-run function per report over a folder of
                Parquet tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
