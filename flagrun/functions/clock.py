"""Match clocks ``M:SS`` / ``M:SS.f`` / ``M:SS.ff`` as integer centiseconds.

Times are kept as whole centiseconds so every threshold (a quarter second,
two seconds, ...) is an exact integer comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any number of minutes, two-digit seconds, optional one- or two-digit fraction.
CLOCK_PATTERN = r"^([0-9]+):([0-9]{2})(?:\.([0-9]{1,2}))?\z"


def clock_cs(clock: Column) -> Column:
    """Centiseconds since match start, or null when the clock does not parse."""
    # The parts are cut at fixed places; one match of the pattern tells whether they are right.
    minutes, rest = F.substring_index(clock, ":", 1), F.substring_index(clock, ":", -1)
    seconds, frac = F.substring(rest, 1, 2), F.substring(rest, 4, 2)
    frac_cs = (F.when(F.length(frac) == 0, F.lit(0))
               .when(F.length(frac) == 1, frac.try_cast("bigint") * 10)
               .otherwise(frac.try_cast("bigint")))
    total = (F.try_multiply(minutes.try_cast("bigint"), F.lit(6000))
             + seconds.try_cast("bigint") * 100 + frac_cs)
    return F.when(clock.rlike(CLOCK_PATTERN), total).cast("bigint")
