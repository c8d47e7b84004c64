"""What a forecast change means to a buyer: its trend and the sentences that explain it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Percent change, either way, from which a price counts as falling or rising.
TREND_PCT = 5.0
#: Future days that a forecast needs to say anything on a card.
MIN_FUTURE_DAYS = 7

#: Answers to "buy now or wait?" on alert cards, by the forecast change over the next month.
INSIGHT_FALLING = "Likely cheaper next month (%s%%): waiting should pay off."
INSIGHT_RISING = "Likely dearer next month (+%s%%): this is the better moment."
INSIGHT_STABLE = "No real change expected next month (%s%%): buy when it suits you."


def change_pct(price: Column, base: Column, digits: int) -> Column:
    """Percent change from ``base`` to ``price``, rounded."""
    return F.round((price - base) / base * 100, digits)


def trend_of(change: Column) -> Column:
    """'falling' below −5%, 'rising' above 5%, else 'stable'; NULL without a change."""
    return F.when(change < -TREND_PCT, "falling").when(change > TREND_PCT, "rising").when(change.isNotNull(), "stable")


def advice_of(change: Column, days: int) -> Column:
    """What to expect of R$ 100 worth of the product after ``days`` days, and what to do about it."""
    later, size = F.format_number(change + 100, 2), F.abs(change).cast("string")
    return (
        F.when(change < -TREND_PCT, F.format_string(f"Expect a fall: what costs R$ 100 today should cost R$ %s in {days} days (%s%% less). Set an alert and come back.", later, size))
        .when(change > TREND_PCT, F.format_string(f"Expect a rise: what costs R$ 100 today should cost R$ %s in {days} days (%s%% more). Today's offers are worth taking.", later, size))
        .otherwise(F.format_string(f"Expect a steady price: {days} days from now it should differ by only %s%%, so choose by store.", size))
    )


def insight_of(change: Column) -> Column:
    """The card sentence for a change over the next month; NULL without one."""
    text = change.cast("string")
    trend = trend_of(change)
    return (F.when(trend == "falling", F.format_string(INSIGHT_FALLING, text)).when(trend == "rising", F.format_string(INSIGHT_RISING, text))
            .when(trend == "stable", F.format_string(INSIGHT_STABLE, text)))
