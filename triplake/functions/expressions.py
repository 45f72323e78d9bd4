"""Column expressions shared by the cleaning, mart and report code.

Every function here returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so all of them stay inside whole-stage code generation
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES_EN = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Full Portuguese month names, January first, used by the fare statistics.
MONTH_NAMES_PT = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

# Labels of the four six-hour parts of the day, midnight first.
DAY_PART_LABELS = [
    "Madrugada (00h-05h)", "Manha (06h-11h)", "Tarde (12h-17h)", "Noite (18h-23h)",
]

_NTZ_EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Half-up rounding of a double, done through a decimal.

    Rounding the double directly lets binary noise decide ties (1.005 is
    stored as 1.00499...). Passing through DECIMAL(38, 8) first fixes the
    value to eight decimals, so ties round up as a person expects.
    NaN and infinities, which a decimal cannot hold, give NULL.
    """
    return F.round(_col(c).try_cast("decimal(38,8)"), digits).cast("double")


def r2(c: Column | str) -> Column:
    """Half-up rounding to two decimals."""
    return round_half_up(c, 2)


def whole_epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp, fraction cut off.

    The difference of two zone-less timestamps is a day-to-second interval
    taken on the wall clock, so no session time zone or daylight-saving
    change takes part; casting it to seconds and then to a long drops the
    fraction of a second.
    """
    since_epoch = _col(ts).cast("timestamp_ntz") - F.lit(_NTZ_EPOCH).cast("timestamp_ntz")
    return since_epoch.cast("interval second").cast("long")


def whole_epoch_microseconds(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp, on the wall clock."""
    since_epoch = _col(ts).cast("timestamp_ntz") - F.lit(_NTZ_EPOCH).cast("timestamp_ntz")
    return (since_epoch.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")


def trip_duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minutes between two meter times, each first cut to whole seconds."""
    return (whole_epoch_seconds(dropoff) - whole_epoch_seconds(pickup)) / F.lit(60.0)


def weekend_flag(day_of_week: Column | str) -> Column:
    """1 for Sunday (1) and Saturday (7) in Spark's day-of-week numbering, else 0."""
    return F.when(_col(day_of_week).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def day_type_label(is_weekend: Column | str) -> Column:
    """'Weekend' for flag 1, 'Weekday' for anything else."""
    return F.when(_col(is_weekend) == 1, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def _name_lookup(names: list[str], month: Column | str) -> Column:
    return F.try_element_at(F.array(*[F.lit(n) for n in names]), _col(month))


def month_name(month: Column | str) -> Column:
    """Full English name of a month number 1-12; NULL outside that range."""
    m = _col(month)
    return F.when(m.between(1, 12), _name_lookup(MONTH_NAMES_EN, m))


def month_name_pt(month: Column | str) -> Column:
    """Full Portuguese name of a month number 1-12; NULL outside that range."""
    m = _col(month)
    return F.when(m.between(1, 12), _name_lookup(MONTH_NAMES_PT, m))


def hour_label_12h(hour: Column | str) -> Column:
    """12-hour clock label: 0 -> '12:00 AM', 9 -> '9:00 AM', 13 -> '1:00 PM'."""
    h = _col(hour)
    return F.format_string(
        "%d:00 %s",
        (h + 11) % 12 + 1,
        F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM")),
    )


def hour_label_24h(hour: Column | str) -> Column:
    """24-hour clock label: 7 -> '07:00'."""
    return F.format_string("%02d:00", _col(hour))


def day_part(hour: Column | str) -> Column:
    """Six-hour part of the day an hour 0-23 falls in."""
    h = _col(hour)
    return F.when(
        h.between(0, 23),
        F.element_at(F.array(*[F.lit(x) for x in DAY_PART_LABELS]), F.floor(h / 6).cast("int") + 1),
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator), F.nullif(_col(denominator), F.lit(0)))


def money_text(value: Column | str, grouping: bool) -> Column:
    """'$' and two decimals, with or without thousands separators.

    The digits come from ``format_number``, which rounds the double's exact
    binary value with ties to even; a negative value reads '-$1.50'.
    """
    v = _col(value)
    digits = F.format_number(F.abs(v), 2)
    if not grouping:
        digits = F.regexp_replace(digits, ",", "")
    sign = F.when(v < 0, F.lit("-$")).otherwise(F.lit("$"))
    return F.when(v.isNotNull(), F.concat(sign, digits))


def plain_decimal_text(value: Column | str, digits: int) -> Column:
    """A number written with a fixed number of decimals and no separators."""
    v = _col(value)
    return F.when(v.isNotNull(), F.regexp_replace(F.format_number(v, digits), ",", ""))


def period_from_file_name(name: Column | str) -> tuple[Column, Column]:
    """(year, month) read from 'yellow_tripdata_YYYY-MM.parquet'; NULLs if it does not match."""
    pattern = r"^yellow_tripdata_(\d{4})-(\d{2})\.parquet$"
    n = _col(name)
    year = F.regexp_extract(n, pattern, 1).try_cast("int")
    month = F.regexp_extract(n, pattern, 2).try_cast("int")
    return year, month


def timestamp_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss', plus '.' and six digits only when the fraction is not zero.

    Works from the zone-less value's own text, so the session time zone
    never shifts it.
    """
    text = _col(ts).cast("timestamp_ntz").cast("string")
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.when(
        text.isNotNull(),
        F.concat(F.substring(text, 1, 19), F.when(F.length(text) > 19, F.concat(F.lit("."), fraction)).otherwise(F.lit(""))),
    )
