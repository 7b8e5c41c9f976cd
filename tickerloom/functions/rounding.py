"""Round numbers for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, rint, when

_FIFTEEN_DIGITS = "0.00000000000000E0"


def round_decimal(value: Column, places: int) -> Column:
    """Round a double to 15 significant digits, then half away from zero to `places` decimals.

    The first step removes floating-point error: 0.03745 * 100 is stored as 3.7449999999999997 but
    should display as 3.75. It needs a string conversion, so it runs only where it can matter.
    """
    scale = 10.0**places
    scaled = value * scale
    nearest = rint(scaled)
    needs_precise_rounding = (F.abs(scaled - nearest) > 0.499) | (F.abs(scaled) > 1e11)
    formatted = call_function("format_number", value, lit(_FIFTEEN_DIGITS))
    precise_result = F.round(coalesce(formatted.try_cast("double"), value), places)
    # Adding zero normalizes -0.0 to 0.0.
    return when(needs_precise_rounding, precise_result).otherwise(nearest / scale + 0.0)


def percent(fraction: Column, places: int = 2) -> Column:
    """Convert a fraction to a rounded percentage."""
    return round_decimal(fraction * 100, places)
