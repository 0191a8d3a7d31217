"""Five-place rounding that agrees with Python's ``round(x, 5)``.

Python rounds by the exact binary value of the double, so a ratio such as
0.458335 (stored a hair below the tie) becomes 0.45833, and an exact tie such
as 1/64 goes to the even digit (0.01562).  Spark's ``round`` and ``bround``
first convert through the shortest decimal text and disagree on about one in
eight contribution values.  ``format_number`` with an explicit pattern uses
Java's ``DecimalFormat`` (HALF_EVEN on the exact value), which matches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIVE_PLACES = "0.00000"


def r5(col: Column) -> Column:
    """Round a double column to five decimals by its exact binary value."""
    return F.call_function("format_number", col, F.lit(FIVE_PLACES)).cast("double")
