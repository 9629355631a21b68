"""churnwise: customer-retention analytics as Spark DataFrame jobs.

The library reads customer snapshots and a log of model scores, cleans them,
evaluates churn models exactly (confusion counts, ROC and precision-recall
curves, a cost-minimising threshold), trains and cross-validates MLlib
classifiers, and turns scores into validated predictions, risk tiers, driver
rankings, dashboard figures and retention worklists.

Subpackages:

- ``sources``   declared schemas, table readers, cleaning and quarantine, sinks
- ``functions`` column expressions shared by the operators (markers, grid, tiers, formats)
- ``operators`` DataFrame-to-DataFrame building blocks
- ``plans``     end-to-end jobs composed from operators
- ``streaming`` Structured Streaming jobs over the score log
"""

__version__ = "0.1.0"
