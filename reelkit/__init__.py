"""reelkit: Spark jobs for analysing a scraped film catalogue, text corpora,
job run-time logs and labelled digit images.

Every operator is a lazy ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark SQL built-ins, so Catalyst can push filters and
projections into the scan and plan partial aggregation before each shuffle.
Python runs on executors only where Spark has no built-in (model arithmetic,
bounded-memory sketches), and then over Arrow batches.

Subpackages:

* ``sources``   readers and writers for parquet, CSV and text files
* ``functions`` column expressions (missing-value tests, tokenising, rounding)
* ``operators`` cleaning, tag expansion, profiling, summaries, ranking,
  word statistics, run-log analytics, feature preparation and metrics
* ``models``    NumPy linear and convolutional classifiers used inside tasks
* ``plans``     end-to-end queries and jobs over a folder of tables
* ``streaming`` Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
