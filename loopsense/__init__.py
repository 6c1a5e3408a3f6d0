"""loopsense: road-sensor readings to labelled traffic-jam training sets, on Spark.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark's own expressions, so a whole job is one plan
that Catalyst optimises and executors run in parallel.

Sub-packages:

* ``functions`` -- column expressions: calendar parts, epoch milliseconds,
  number and timestamp text checks, the feature catalog.
* ``sources`` -- readers for the typed tables and the raw CSV feed.
* ``operators`` -- joins, labels, screens, aggregates, sequence analytics,
  sketches, graph and model operators.
* ``plans`` -- whole jobs: training-set exports and request runs.
* ``streaming`` -- the same work as continuous Structured Streaming queries.
"""

__version__ = "0.1.0"
