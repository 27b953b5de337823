"""firmgeo: company-registry and location analytics on Spark.

The package turns monthly open-data releases of the company registry into a
clean registry table, locates each company (cached geocoding, a gazetteer and
imputation from neighbours), and answers radius, activity and contact
searches with summaries and exports.  Every operator is a DataFrame to
DataFrame function, so a team can compose them with ``df.transform``.

Layout:

* ``functions`` - column expressions (text cleaning, geodesy, hashing).
* ``sources``   - typed table readers, landing listings, cache and registry
  storage, exports and JDBC.
* ``operators`` - ingest, imputation, geocoding, search and report operators.
* ``plans``     - one job per named query, taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs (monthly refresh, search serving,
  provider answers to cache).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
