"""loadcast: metered-energy time series on Spark.

Clean and merge meter feeds, derive calendar, weather, lag and rolling
features, profile them, train and evaluate boosted-tree regressors of
energy, and score data in batch or as a stream. Every operator is a plain
function over DataFrames; the jobs in ``loadcast.plans`` compose them.
"""

__version__ = "0.1.0"
