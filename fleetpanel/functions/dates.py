"""Date expressions for extract filenames, week boundaries and vehicle ages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpanel.functions.numeric import ColumnOrName

DAYS_PER_YEAR = 365.25

_EXTRACT_FILENAME_PATTERN = r"\Arevenue_(?!0000)([0-9]{4})(0[1-9]|1[0-2])\.csv\z"


def parse_extract_month(filename: ColumnOrName) -> Column:
    """The first day of the month in a name like ``revenue_202301.csv``; null for other names."""
    year, month = (
        F.regexp_extract(filename, _EXTRACT_FILENAME_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return F.make_date(year, month, F.lit(1))


def week_end(date: ColumnOrName) -> Column:
    """Return the last day of the date's Monday-to-Sunday week."""
    return F.date_add(date, 6 - F.weekday(date))


def to_year_month(date: ColumnOrName) -> Column:
    """Convert a date to a YYYYMM integer."""
    return F.year(date) * 100 + F.month(date)


def age_in_years(date: ColumnOrName, registered_on: ColumnOrName) -> Column:
    return F.datediff(date, registered_on) / DAYS_PER_YEAR
