"""PageRank and connected components, for one small graph per row or one large graph per table."""

from pyspark import cloudpickle

from gistmill.graph import kernels

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)
