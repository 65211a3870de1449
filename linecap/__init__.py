"""linecap: process-capability (SPC) reporting for extrusion lines on Spark.

The package turns landed sensor history of production lines into a per-batch
quality report: a dense per-second grid with forward fill, production batches
per measuring station, target values from control records, removal of stopped
and changeover time, 10-second downsampling, SPC metrics (mean, Cp, Ca, Cpk,
pass rates, limit counts) and an as-of match of downstream to upstream batches.
Every step is a DataFrame -> DataFrame function, so it plans as one Spark job.
"""

__version__ = "0.1.0"
