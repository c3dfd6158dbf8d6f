"""Item-to-item collaborative filtering on Spark DataFrames.

The package imports ratings and titles into versioned tables, trains a model
of each movie's most similar movies by adjusted cosine similarity, predicts
ratings for (user, movie) requests and recommends movies for shopping carts.

Layout:

* ``functions`` -- Column expressions (parsing, rounding, formatting).
* ``sources`` -- versioned cell tables with a commit log, CSV and text sinks.
* ``operators`` -- DataFrame -> DataFrame steps (versions, similarity,
  scoring, recommendation, imports, quality reports, sketches).
* ``plans`` -- whole jobs that read a folder of tables and return a result.
* ``streaming`` -- Structured Streaming versions of the import and
  recommendation jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
