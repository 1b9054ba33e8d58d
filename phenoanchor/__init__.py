"""Anchor-based phenotyping of health records on Spark.

Raw patient, admission, diagnosis and prescription tables become sparse
``(patient_id, feature, value)`` tuples.  A phenotype's anchors (trusted codes
or drug terms) label its patients, the anchors are hidden from the features,
and one logistic regression per phenotype learns which other features predict
the label.  Every step is a DataFrame transformation; ``pyspark.ml`` does the
fitting.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
