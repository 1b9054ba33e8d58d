"""Seeded, reproducible assignment of patients to split sides and folds.

The side depends only on the seed and the patient id, so a patient lands on
the same side for every phenotype and in every run, on any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A patient trains when the first four hex digits of its digest sort below this
# value: 0xe666 / 0x10000 is 0.9, the job's 90/10 split.
TRAIN_BOUND = "e666"


def split_side(patient_id: Column, seed: int = 42) -> Column:
    """'train' or 'test' from ``md5('<seed>:<patient_id>')``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), patient_id))
    return F.when(F.substring(digest, 1, 4) < TRAIN_BOUND, F.lit("train")).otherwise(F.lit("test"))


def fold_of(patient_id: Column, folds: int, seed: int = 42) -> Column:
    """A fold number in ``0..folds-1`` from ``md5('<seed>:fold:<patient_id>')``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:fold:"), patient_id))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(folds)).cast("int")


def split_fold(patient_id: Column, folds: int, seed: int = 42) -> Column:
    """A fold number in ``0..folds-1`` from the four digits that decide :func:`split_side`."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), patient_id))
    return F.pmod(F.conv(F.substring(digest, 1, 4), 16, 10).cast("int"), F.lit(folds))
