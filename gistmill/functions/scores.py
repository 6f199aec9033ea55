"""Score quantization and summary reduction metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are sums of short decimal fractions, so many fall exactly halfway between two
# six-decimal values. The epsilon makes them all round up, regardless of floating-point error.
ROUNDING_EPSILON = 1e-10


def quantize_score(score: Column) -> Column:
    """Round a score to integer millionths, so that floating-point error does not affect ordering."""
    return F.floor((score + ROUNDING_EPSILON) * 1e6 + 0.5)


def reduction_ratio(summary_tokens: Column, document_tokens: Column) -> Column:
    """Return the fraction of a document's tokens omitted from its summary, or null for an empty document."""
    return 1 - F.try_divide(summary_tokens, document_tokens)


def is_publishable(reduction: Column, min_reduction: float) -> Column:
    """Return whether a summary's reduction ratio exceeds ``min_reduction``. Never null."""
    return F.coalesce(reduction > min_reduction, F.lit(False))
