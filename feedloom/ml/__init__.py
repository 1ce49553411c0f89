"""Predicting the direction of the next price move: features, models, evaluation and serving."""

from pyspark import cloudpickle

from feedloom.ml import kernels

# Pickle the worker-side functions by value so they ship with each task. Executors then need NumPy,
# pandas and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(kernels)
