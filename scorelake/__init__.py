"""scorelake: customer propensity scoring on Spark.

The package cleans raw monthly extracts of a consumer lender (profiles,
credit contracts, marketing contacts and service tickets), builds a
point-in-time feature table with one row per customer and month, screens
features statistically, trains and explains classifiers for a rare
"took a new credit" outcome, and turns scores into deciles, contact lists
and back-tests.

Layout:

* ``functions``  column expressions (parsing, dates, keyword rules, math)
* ``sources``    declared raw schemas, readers and writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``ml``         preprocessing estimators, model training and explanation
* ``plans``      end-to-end jobs that read a folder of raw tables
* ``streaming``  incremental jobs over append-only extracts
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package travel to Python workers by value, so executors need
# no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
