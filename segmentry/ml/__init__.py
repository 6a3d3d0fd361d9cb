"""Machine learning operators as composable, persistable ``pyspark.ml`` pipeline stages.

Stages take their parameters as keyword arguments and work on plain columns rather than vectors. An
estimator's ``fit_on`` is a SQL predicate, so one pipeline can split the data, fit on the training
split and transform all splits. ``storage.save_model`` and ``storage.load_model`` persist and
restore a fitted stage or pipeline, including dictionaries and centroids of any size.
"""
