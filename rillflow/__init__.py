"""rillflow: watershed and terrain analytics as Spark DataFrame jobs.

Elevation grids, flow directions, lakes, basin polygons, uploaded points and
flood-model depth frames are all plain DataFrames.  Every operator takes and
returns DataFrames keyed by grid (and basin where relevant), so one Spark job
covers every grid and basin at once instead of looping over them.

Layout:
  sources/    readers that turn delivered raw tables into clean typed tables
  functions/  column expressions (direction codes, affine transforms, geometry)
  operators/  DataFrame-to-DataFrame operators (flow, lakes, networks, ...)
  plans/      whole jobs that read a table folder and return a result
  streaming/  Structured Streaming variants of the frame job
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

# Pandas kernels (tile flooding, ring assembly, bank fitting) run in Python
# workers.  Shipping this package's functions by value lets executors run
# them without an installed copy of the package.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
