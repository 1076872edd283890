"""cirrus: weather-station telemetry ingest and analytics on Apache Spark.

The package turns raw logger traffic into analysis-ready tables:

* push ingest: ``key=value`` logger messages become typed observation rows with
  dew point and arrival second, and malformed messages are set aside with an
  error code (:mod:`cirrus.operators.ingest`);
* poll decode: self-describing JSON logger responses become records of logger
  time, record number and a name-to-value map (:mod:`cirrus.operators.records`);
* image harvest: chart and satellite index pages yield image links that are
  fetched and stored by file name (:mod:`cirrus.operators.images`);
* analytics and quality control over the landed observations
  (:mod:`cirrus.operators`), batch and Structured Streaming alike.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune, push down and fuse them.
"""

__all__ = ["schemas"]
