"""Scalar column expressions shared by the warehouse jobs."""

from starmart.functions.dates import date_key, date_parts
from starmart.functions.fingerprints import fingerprint
from starmart.functions.numeric import exact_avg, float_ratio

__all__ = ["date_key", "date_parts", "exact_avg", "fingerprint", "float_ratio"]
