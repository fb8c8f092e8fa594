"""credence: consumer-credit feature engineering and risk scoring on Spark.

The library turns an applicant table and six credit-history tables into one
row of features per applicant, bins and encodes those features against the
default label, selects them by information value, variance, correlation or
tree importance, and trains, cross-validates and applies a class-balanced
logistic model.  Every step is a Spark DataFrame or MLlib job, so the same
code runs on a laptop and on a cluster.

Subpackages
-----------
sources    declared table schemas, loading, sinks
functions  column expressions (guarded ratios, flags, row statistics)
operators  reusable DataFrame operators (cleaning, rollups, windows,
           encoding, binning, selection, models, metrics, profiling)
plans      the domain jobs built from the operators, one function per job
streaming  Structured Streaming versions of the monthly and payment feeds
"""

__version__ = "0.1.0"
