"""Neighbourhood-based collaborative filtering on Apache Spark.

``functions`` contains column expressions, ``sources`` readers and writers, ``operators`` and
``models`` DataFrame transformations, ``plans`` batch jobs and ``streaming`` streaming
jobs.
"""

from corater.operators.matrix import Axis
from corater.operators.recommender import Recommender, Settings
from corater.operators.similarity import Measure

__all__ = ["Axis", "Measure", "Recommender", "Settings"]
