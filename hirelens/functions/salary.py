"""Parse free-text salaries into annual USD amounts and assign salary bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.numbers import NUMBER, array_mean, round_to_cents
from hirelens.functions.text import SPACE, find_all
from hirelens.vocabulary import UNDISCLOSED_SALARY_BAND, SALARY_BANDS, TOP_SALARY_BAND

RUPEES_PER_DOLLAR = 83.0
RUPEE_THRESHOLD = 100_000.0
_RUPEES_PER_LAKH = 100_000.0

# Supported salary formats: "4 - 9 LPA" (lakhs per annum), "85K", and bare numbers.
_LAKH_RANGE = rf"(?i)(?<![0-9])({NUMBER}){SPACE}*+-?{SPACE}*+({NUMBER})?{SPACE}*+lpa"
_THOUSANDS = rf"(?iu)(?<![0-9])({NUMBER}){SPACE}*+k"
_BARE_NUMBER = r"[0-9][0-9.]*+"


def annual_usd(
    salary: Column,
    rupees_per_dollar: float = RUPEES_PER_DOLLAR,
    rupee_threshold: float = RUPEE_THRESHOLD,
) -> Column:
    """Return the midpoint of the ``salary`` range in USD, rounded to cents; null if unparseable.

    The order of precedence is lakhs, thousands, then bare numbers. Bare numbers have no currency,
    so a mean above ``rupee_threshold`` is assumed to be in rupees. Amounts that overflow a double
    yield null.
    """
    text = F.translate(salary, ",₹$", "")

    low, high = (
        F.regexp_extract(text, _LAKH_RANGE, group).try_cast("double")
        * _RUPEES_PER_LAKH
        / rupees_per_dollar
        for group in (1, 2)
    )
    lakhs_usd = F.when(text.rlike(_LAKH_RANGE), (low + F.coalesce(high, low)) / 2)
    thousands_usd = array_mean(find_all(text, _THOUSANDS, 1), scale=1000.0)
    bare_mean = array_mean(find_all(text, _BARE_NUMBER))
    bare_usd = bare_mean / F.when(
        bare_mean > rupee_threshold, rupees_per_dollar
    ).otherwise(1.0)
    return round_to_cents(F.coalesce(lakhs_usd, thousands_usd, bare_usd))


def band_of(amount: Column) -> Column:
    """Return the salary band for an annual USD amount. Lower bounds are inclusive."""
    band = F.when(amount.isNull() | F.isnan(amount), UNDISCLOSED_SALARY_BAND)
    for label, upper_bound in SALARY_BANDS:
        band = band.when(amount < upper_bound, label)
    return band.otherwise(TOP_SALARY_BAND)
