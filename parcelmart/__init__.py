"""parcelmart: a PySpark warehouse and analytics library for marketplace order delivery.

Raw text extracts are landed and profiled, staged with explicit contracts,
modelled as a star schema, checked, and analysed for seller lead times,
cohort retention and delivery trends.  See ``parcelmart.jobs`` for runnable
jobs and ``parcelmart.plans`` for the DataFrame-level building blocks.
"""

__version__ = "0.1.0"
