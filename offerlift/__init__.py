"""Campaign and uplift analytics on Spark.

From an offer catalogue, customer profiles and an event log, the library profiles the data,
attributes views and redemptions to the offers sent, builds a point-in-time customer-by-wave
panel, estimates the extra spend each offer causes, fits uplift and response models and picks
the best offer, or none, for every customer.

Sub-packages:

* ``sources``   typed readers and table stores for the three raw inputs.
* ``functions`` column expressions shared by the operators.
* ``operators`` DataFrame-to-DataFrame building blocks (panel, reports, effects, policy).
* ``plans``     end-to-end jobs that read a data folder and return one result table.
* ``streaming`` Structured Streaming versions of the event ingest and attribution jobs.
"""

__version__ = "0.1.0"
