"""How a month's gross premium changes after the month has ended.

Charges arrive late and are delivered again, so a month has another total at every later month end.
Both reports here start from the same small table: per charge month and month end, by how much the
total differs from the one a month earlier.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.functions import dates as D, money as M
from premia.sources.schemas import MONEY
from premia.sources.sinks import TableStore, new_run_id

CLOSES_TABLE = "premium_closes"
CLOSES_SCHEMA = T.StructType([
    T.StructField("charged_party", T.StringType()),
    T.StructField("charge_month", T.DateType()),
    T.StructField("booking_month", T.StringType()),
    T.StructField("gross_change", MONEY),
])


def ended_months(cfg: ReportingConfig) -> list[dt.date]:
    """First days of the calendar's months that have ended by ``as_of``."""
    first, end = (day.year * 12 + day.month - 1 for day in (cfg.calendar_start, cfg.as_of))
    return [dt.date(n // 12, n % 12 + 1, 1) for n in range(first, end)]


def changes_by_month_end(history: DataFrame, by: Sequence[str], first: dt.date, last: dt.date) -> DataFrame:
    """Change of gross premium per ``by``, charge month and the month at whose end it first shows.

    A version counts at every month end from the one after it became current to the one before it
    was replaced. It thus adds its premium once and takes it away once, instead of being repeated for
    each month end. What happened before ``first`` or before the charge's own month shows at their ends.
    """
    charge_month = D.month_start(D.utc_date(F.col("created_at")))
    shown = lambda at: F.greatest(D.month_start(D.utc_date(F.col(at))), charge_month, F.lit(first))
    gross = F.coalesce(M.gross_premium(F.col("premium_amount"), F.col("status")), M.zero())
    added, removed = shown("valid_from"), F.when(F.col("valid_to").isNotNull(), shown("valid_to"))
    events = F.array(F.struct(added.alias("shown_in"), gross.alias("gross")), F.struct(removed.alias("shown_in"), M.money(-gross).alias("gross")))
    return (
        history.where(F.col("created_at").isNotNull() & ~added.eqNullSafe(removed))
        .select(*by, charge_month.alias("charge_month"), F.inline(events))
        .where(F.col("shown_in") <= F.lit(last))
        .groupBy(*by, "charge_month", "shown_in").agg(M.money(F.sum("gross")).alias("gross_change"))
    )


def close_months(store: TableStore, history: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Close each month that has ended by ``as_of`` and isn't closed yet; returns all closes.

    A closed month is never written again. The next month to close books the difference between
    what its charges and those of earlier months amount to now and what has been booked for them,
    so that the books always add up to the charges, however late these were delivered.
    """
    closed = store.known_parts(CLOSES_TABLE)
    to_close = [month for month in ended_months(cfg) if not closed or f"{month:%Y-%m}" > max(closed)]
    if to_close:
        changes = changes_by_month_end(history, ["charged_party"], to_close[0], to_close[-1])
        if closed:
            booked = store.read(CLOSES_TABLE, CLOSES_SCHEMA).select(
                "charged_party", "charge_month", F.lit(to_close[0]).alias("shown_in"), M.money(-F.col("gross_change")).alias("gross_change"))
            changes = changes.unionByName(booked).groupBy("charged_party", "charge_month", "shown_in").agg(
                M.money(F.sum("gross_change")).alias("gross_change"))
        closes = changes.where(F.col("gross_change") != 0).withColumn("booking_month", D.year_month(F.col("shown_in")))
        run = new_run_id()
        parts = store.write_parts(run, CLOSES_TABLE, closes.select(*CLOSES_SCHEMA.names, F.col("booking_month").alias("closed_month")),
                                  "closed_month", [f"{month:%Y-%m}" for month in to_close])
        store.commit(run, [], parts={CLOSES_TABLE: parts})
    return store.read(CLOSES_TABLE, CLOSES_SCHEMA)


def booked_premiums(closes: DataFrame) -> DataFrame:
    """Per partner and booking month: the month's own premium and adjustments to earlier months."""
    own = D.year_month(F.col("charge_month")) == F.col("booking_month")
    total = lambda which: M.money(F.sum(F.when(which, F.col("gross_change")).otherwise(M.zero())))
    return (
        closes.groupBy(F.col("charged_party").alias("party_key"), "booking_month")
        .agg(total(own).alias("current_premium"), total(~own).alias("prior_adjustment"))
        .where((F.col("current_premium") != 0) | (F.col("prior_adjustment") != 0))
        .withColumn("booked_premium", M.money(F.col("current_premium") + F.col("prior_adjustment")))
    )


def premium_development(history: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Gross premium of each month by its age in months, projected where the future would tell.

    Projections follow the chain-ladder method: a month grows from one age to the next as all
    months that have reached the next age did together.
    """
    months = ended_months(cfg)
    first, last = F.lit(months[0]), F.lit(months[-1])
    changes = changes_by_month_end(history, [], months[0], months[-1])
    ages = history.sparkSession.range(len(months)).select(
        F.add_months(first, F.col("id").cast("int")).alias("charge_month"),
        F.explode(F.sequence(F.lit(0), F.lit(len(months) - 1))).alias("age")).withColumn("shown_in", F.add_months("charge_month", F.col("age")))

    by_age = Window.partitionBy("charge_month").orderBy("age")
    so_far = by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_known = F.col("shown_in") <= last
    known = ages.join(changes, ["charge_month", "shown_in"], "left").select(
        "charge_month", "age", is_known.alias("is_known"),
        F.when(is_known, F.coalesce(F.sum("gross_change").over(so_far), M.zero())).alias("gross"))

    same_age = Window.partitionBy("age")
    grown = known.withColumn("next", F.lead("gross").over(by_age))
    before = F.sum(F.when(F.col("next").isNotNull(), F.col("gross"))).over(same_age).cast("double")
    growth = F.when(before != 0, F.sum("next").over(same_age).cast("double") / before).otherwise(1.0)
    steps = grown.withColumn("growth", growth).withColumn("step", F.when(~F.col("is_known"), F.lag("growth").over(by_age)).otherwise(1.0))
    return steps.select(
        F.col("charge_month").alias("month_start"), F.col("age").cast("bigint").alias("age_months"),
        (F.last("gross", ignorenulls=True).over(so_far).cast("double") * F.product("step").over(so_far)).alias("gross_premium"),
        (~F.col("is_known")).alias("is_projected"))
