"""The metric layer: named metrics over the two facts of the star schema.

Two semantic models exist. ``transactions`` (the transaction fact, timed by
transaction_date) carries the finance measures and reaches the party entity and the
calendar; ``customers_daily`` (the daily contract fact, timed by calendar_date)
carries the customer measures and reaches the product group entity and the calendar.

Dimension attributes are the same pure functions of the entity key that build the
dimension tables, so an ``entity__attribute`` request is answered by deriving the
attribute in place (what the left join to the dimension returns, NULL for keys the
dimension lacks) instead of joining a dimension that grows with the data. Attributes
that no function of the key gives, such as a partner's region, come from dimension
tables that the schema names. The facts are then aggregated by key first. Each model
is aggregated on its own; several models are then aligned on the shared group columns
(drill-across), so no fact multiplies the other's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.functions import classify, dates as D
from premia.functions.keys import composite_key
from premia.operators.cumulative import dense_cumulative
from premia.operators.lookup import StoredDimension, lookup
from premia.plans.calendar import calendar_attributes
from premia.plans.coverage import coverage_by_day
from premia.plans.customers import product_group_name
from premia.plans.finance import party_name
from premia.sources.schemas import MONEY


@dataclass(frozen=True)
class Measure:
    agg: str            # 'sum', 'count' (non-NULL values) or 'count_distinct'
    column: str

    def column_expr(self) -> Column:
        col = F.col(self.column)
        if self.agg == "sum":
            return F.sum(col)
        if self.agg == "count":
            return F.count(col)
        if self.agg == "count_distinct":
            return F.countDistinct(col)
        raise ValueError(f"unknown aggregation {self.agg}")


@dataclass(frozen=True)
class Metric:
    name: str
    label: str
    description: str
    model: str
    kind: str                                   # 'simple', 'derived' or 'cumulative'
    measure: Measure | None = None
    inputs: tuple[str, ...] = ()                # derived: the metrics it combines
    combine: Callable[..., Column] | None = None


def _calendar_dimension(attr: str, day_col: str, cfg: ReportingConfig) -> Callable[[], Column]:
    def build() -> Column:
        day = F.col(day_col)
        return F.when(D.in_calendar(day, cfg.calendar_start, cfg.calendar_end),
                      calendar_attributes(day)[attr])
    return build


def _keyed(key: str, derive: Callable[[Column], Column]) -> Callable[[], Column]:
    return lambda: F.when(F.col(key).isNotNull(), derive(F.col(key)))


#: The column that holds each entity's key in its fact.
ENTITY_KEYS = {"party": "party_key", "product_group": "product_group_key", "customer": "user_id"}


@dataclass(frozen=True)
class SemanticModel:
    name: str
    time_column: str
    entities: tuple[str, ...]
    dimensions: dict[str, Callable[[], Column]] = field(default_factory=dict)


CALENDAR_ATTRIBUTES = ("is_weekend", "week_number", "month_short", "year_month", "year", "quarter", "month")


def semantic_models(cfg: ReportingConfig = DEFAULT_CONFIG) -> dict[str, SemanticModel]:
    tx_dims: dict[str, Callable[[], Column]] = {
        "status_key": lambda: F.col("status_key"),
        "premium_currency": lambda: F.col("premium_currency"),
        "party": lambda: F.col("party_key"),
        "party__party_key": lambda: F.col("party_key"),
        "party__party_name": _keyed("party_key", party_name),
        "party__party_type": _keyed("party_key", classify.party_type),
    }
    cust_dims: dict[str, Callable[[], Column]] = {
        "is_active": lambda: F.col("is_active"),
        "customer": lambda: F.col("user_id"),
        "customer_daily": lambda: composite_key(F.col("user_id"), F.col("product_group_key"),
                                                F.col("calendar_date")),
        "product_group": lambda: F.col("product_group_key"),
        "product_group__product_group_key": lambda: F.col("product_group_key"),
        "product_group__product_group_name": _keyed("product_group_key", product_group_name),
        "product_group__product_category": _keyed("product_group_key", classify.product_category),
    }
    for attr in CALENDAR_ATTRIBUTES:
        tx_dims[f"date__{attr}"] = _calendar_dimension(attr, "transaction_date", cfg)
        cust_dims[f"date__{attr}"] = _calendar_dimension(attr, "calendar_date", cfg)
    # Other names of the same dimensions, as requests may spell them.
    tx_dims["status"] = tx_dims["status_key"]
    for dims in (tx_dims, cust_dims):
        dims |= {name.replace("date__", "calendar_day__", 1): build for name, build in dims.items()
                 if name.startswith("date__")}
    return {
        "transactions": SemanticModel("transactions", "transaction_date", ("party",), tx_dims),
        "customers_daily": SemanticModel("customers_daily", "calendar_date", ("product_group", "customer"), cust_dims),
    }


def _difference(a: Column, b: Column) -> Column:
    return (a - b).cast(MONEY)


METRICS: dict[str, Metric] = {
    m.name: m for m in [
        Metric("total_gross_premium", "Gross premium", "Premium of processed charges",
               "transactions", "simple", Measure("sum", "gross_premium_amount")),
        Metric("total_net_premium", "Net premium", "Premium of processed charges less refunds",
               "transactions", "simple", Measure("sum", "net_premium_amount")),
        Metric("transaction_count", "Transactions", "Number of charges, whatever their status",
               "transactions", "simple", Measure("count", "transaction_id")),
        Metric("refund_impact", "Refund impact", "Premium lost to refunds: gross less net",
               "transactions", "derived",
               inputs=("total_gross_premium", "total_net_premium"), combine=_difference),
        Metric("active_customers", "Active customers", "Distinct customers with a covered day",
               "customers_daily", "simple", Measure("count_distinct", "user_id")),
        Metric("active_contracts", "Active contract-days", "Contracts in force, summed over days; by day, the contracts in force",
               "customers_daily", "simple", Measure("sum", "active_contract_count")),
        Metric("total_daily_premium", "Earned premium", "Monthly premiums spread over the days they cover",
               "customers_daily", "simple", Measure("sum", "daily_premium")),
        Metric("total_acquired_premium", "Acquired premium", "Monthly premiums of contracts on their first day",
               "customers_daily", "simple", Measure("sum", "acquired_premium")),
        Metric("cumulative_acquired_premium", "Acquired premium to date", "All premium acquired up to a day",
               "customers_daily", "cumulative",
               Measure("sum", "acquired_premium")),
    ]
}


@dataclass(frozen=True)
class StarSchema:
    """The two facts the metrics aggregate, and ``dimensions`` stored for ``party``, ``product_group`` or ``customer``.

    An attribute ``region`` of a stored party dimension is asked for as ``party__region``. Other
    dimensions are derived from the keys of the facts.

    ``customers_monthly``, the daily contract fact by month, answers the requests that don't tell
    days apart, if given. ``contracts``, the intervals behind the fact, answer those by day and the
    running totals, if given.
    """
    transactions: DataFrame
    customers_daily: DataFrame
    customers_monthly: DataFrame | None = None
    contracts: DataFrame | None = None
    dimensions: Mapping[str, StoredDimension] = field(default_factory=dict)

    def stored(self, model: SemanticModel, dim: str) -> StoredDimension | None:
        """The stored dimension that a request's ``entity__attribute`` comes from, if any."""
        entity, _, attribute = dim.partition("__")
        found = self.dimensions.get(entity) if entity in model.entities else None
        return found if found and attribute in found.attributes else None

    def fact(self, model: str, by_day: bool = True) -> DataFrame:
        if model == "transactions":
            return self.transactions
        return self.customers_daily if by_day or self.customers_monthly is None else self.customers_monthly


def needs_days(group_by: Sequence[str], grain: str | None) -> bool:
    """Whether a request on the contract fact may put two days of one month into different rows.

    Calendar attributes count as such, since the calendar may end within a month.
    """
    return grain in ("day", "week") or any(map(tells_days, group_by))


def tells_days(dim: str) -> bool:
    """Whether a dimension of the contract fact differs between the days of one contract."""
    return dim == "customer_daily" or dim.startswith(("date__", "calendar_day__"))


def describe_metrics(cfg: ReportingConfig = DEFAULT_CONFIG) -> list[dict[str, str]]:
    """Every metric with its label, description and the dimensions it can be grouped by."""
    models = semantic_models(cfg)
    return [{"name": m.name, "label": m.label, "description": m.description,
             "dimensions": ",".join(sorted(models[m.model].dimensions))} for m in METRICS.values()]


METRIC_TIME = "metric_time"


def _group_columns(model: SemanticModel, group_by: Sequence[str], grain: str | None) -> list[Column]:
    cols = []
    if grain is not None:
        cols.append(D.truncate_to_grain(F.col(model.time_column), grain).alias(METRIC_TIME))
    for dim in group_by:
        if dim not in model.dimensions:
            raise ValueError(f"dimension {dim!r} is not reachable from the {model.name} model")
        cols.append(model.dimensions[dim]().alias(dim))
    return cols


def _output_names(group_by: Sequence[str], grain: str | None) -> list[str]:
    return ([METRIC_TIME] if grain is not None else []) + list(group_by)


def _by_stored_dimensions(schema: StarSchema, model: SemanticModel, measures: Mapping[str, Measure],
                          group_by: Sequence[str], grain: str | None) -> DataFrame:
    """Aggregate by attributes of stored dimensions.

    The fact is summed per entity key, and per day where a dimension has history, before any lookup, so
    that a key on a large share of all rows costs a row per task. Columns to count distinct stay as keys.
    """
    wanted: dict[str, list[str]] = {}
    for dim in group_by:
        if schema.stored(model, dim):
            entity, _, attribute = dim.partition("__")
            wanted.setdefault(entity, []).append(attribute)
    others = [dim for dim in group_by if not schema.stored(model, dim)]
    history = any(schema.dimensions[e].has_history for e in wanted)
    keys = [F.col(ENTITY_KEYS[e]).alias(f"__{e}") for e in wanted]
    day = [F.col(model.time_column).alias("__day")] if history else []
    counted = {m.column: f"__distinct_{m.column}" for m in measures.values() if m.agg == "count_distinct"}
    summed = {n: m for n, m in measures.items() if m.agg != "count_distinct"}
    fact = schema.fact(model.name, history or needs_days(group_by, grain))
    rows = fact.groupBy(*_group_columns(model, others, grain), *keys, *day, *[F.col(c).alias(n) for c, n in counted.items()]).agg(
        F.count("*").alias("__rows"), *[m.column_expr().alias(n) for n, m in summed.items()])
    for entity, attributes in wanted.items():
        found = lookup(rows, schema.dimensions[entity], f"__{entity}", attributes, "__day" if history else None)
        rows = found.withColumnsRenamed({a: f"{entity}__{a}" for a in attributes})
    return rows.groupBy(*_output_names(group_by, grain)).agg(*[
        F.countDistinct(counted[m.column]).alias(n) if m.agg == "count_distinct" else F.sum(n).cast(rows.schema[n].dataType).alias(n)
        for n, m in measures.items()])


def _simple_and_derived(schema: StarSchema, model: SemanticModel, names: Sequence[str],
                        group_by: Sequence[str], grain: str | None) -> DataFrame:
    needed: list[str] = []
    for name in names:
        metric = METRICS[name]
        for base in (metric.inputs if metric.kind == "derived" else (name,)):
            if base not in needed:
                needed.append(base)
    measures = {n: METRICS[n].measure for n in needed}
    keys = _output_names(group_by, grain)
    stored = any(schema.stored(model, dim) for dim in group_by)
    if not stored and model.name == "customers_daily" and grain == "day" and schema.contracts is not None and not any(map(tells_days, group_by)):
        kept = [c for c in schema.contracts.columns if c not in group_by]
        grouped = schema.contracts.select(*kept, *_group_columns(model, group_by, None))
        return coverage_by_day(grouped, group_by, METRIC_TIME).select(*keys, *names)
    if stored:
        aggregated = _by_stored_dimensions(schema, model, measures, group_by, grain)
    else:
        fact = schema.fact(model.name, needs_days(group_by, grain))
        aggregated = fact.groupBy(*_group_columns(model, group_by, grain)).agg(*[m.column_expr().alias(n) for n, m in measures.items()])
    outputs = []
    for name in names:
        metric = METRICS[name]
        if metric.kind == "derived":
            outputs.append(metric.combine(*[F.col(i) for i in metric.inputs]).alias(name))
        else:
            outputs.append(F.col(name))
    return aggregated.select(*keys, *outputs)


def cumulative_by_day(schema: StarSchema, model: SemanticModel, metric: Metric,
                      group_by: Sequence[str]) -> DataFrame:
    """The metric's all-time running total per group and day (dense days).

    Premium is acquired on first days only, so contract intervals are enough where they are given.
    """
    if any(schema.stored(model, dim) for dim in group_by):
        daily = _by_stored_dimensions(schema, model, {"__day_value": metric.measure}, group_by, "day")
        return dense_cumulative(daily, list(group_by), METRIC_TIME, "__day_value", metric.name)
    dims = _group_columns(model, group_by, None)
    if schema.contracts is not None and metric.measure.column == "acquired_premium" and not any(map(tells_days, group_by)):
        acquired = F.sum("monthly_premium").cast(MONEY).alias("__day_value")
        daily = schema.contracts.groupBy(F.col("contract_start_date").alias(METRIC_TIME), *dims).agg(acquired, F.max("last_covered_day").alias("__last_day"))
        return dense_cumulative(daily, list(group_by), METRIC_TIME, "__day_value", metric.name, last_day="__last_day")
    day = F.col(model.time_column).alias(METRIC_TIME)
    daily = schema.fact(model.name).groupBy(day, *dims).agg(metric.measure.column_expr().alias("__day_value"))
    return dense_cumulative(daily, list(group_by), METRIC_TIME, "__day_value", metric.name)


def _cumulative(schema: StarSchema, model: SemanticModel, metric: Metric,
                group_by: Sequence[str], grain: str | None, period_agg: str) -> DataFrame:
    daily = cumulative_by_day(schema, model, metric, group_by)
    if grain in (None, "day"):
        return daily if grain == "day" else daily.groupBy(*group_by).agg(
            F.max_by(metric.name, METRIC_TIME).alias(metric.name))
    period = D.truncate_to_grain(F.col(METRIC_TIME), grain).alias("__period")
    pick = F.min_by if period_agg == "first" else F.max_by
    return (
        daily.groupBy(period, *group_by)
        .agg(pick(metric.name, METRIC_TIME).alias(metric.name))
        .withColumnRenamed("__period", METRIC_TIME)
        .select(METRIC_TIME, *group_by, metric.name)
    )


def drill_across(results: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Align per-model results on shared keys: full outer join, NULL keys matching."""
    out = results[0]
    for nxt in results[1:]:
        if not keys:
            raise ValueError("metrics of different models need at least one shared group column")
        left = out.select(*[F.col(k).alias(f"__l_{k}") for k in keys],
                          *[c for c in out.columns if c not in keys])
        cond = [F.col(f"__l_{k}").eqNullSafe(nxt[k]) for k in keys]
        joined = left.join(nxt, cond, "full_outer")
        out = joined.select(
            *[F.coalesce(F.col(f"__l_{k}"), nxt[k]).alias(k) for k in keys],
            *[F.col(c) for c in left.columns if not c.startswith("__l_")],
            *[nxt[c] for c in nxt.columns if c not in keys],
        )
    return out


def query_metrics(schema: StarSchema, metrics: Sequence[str], group_by: Sequence[str] = (),
                  grain: str | None = None, cfg: ReportingConfig = DEFAULT_CONFIG,
                  period_agg: str = "first") -> DataFrame:
    """Answer a request of named metrics by dimensions and an optional time grain.

    ``group_by`` names dimensions of the metrics' model (``party__party_type``,
    ``product_group__product_category``, ``date__is_weekend``, ``status_key`` ...);
    ``grain`` adds ``metric_time`` at day, week (Monday), month, quarter or year on
    each model's own time column, as does ``metric_time__month`` (or another grain) in
    ``group_by``. Cumulative metrics run over a dense day series and
    report each period by its first day (``period_agg='first'``) or last day.
    """
    grains = [g.removeprefix(f"{METRIC_TIME}__") for g in group_by if g.startswith(f"{METRIC_TIME}__")]
    if len({*grains, *([grain] if grain else [])}) > 1:
        raise ValueError("a request has one time grain")
    grain, group_by = grain or (grains[0] if grains else None), [g for g in group_by if not g.startswith(f"{METRIC_TIME}__")]
    unknown = [m for m in metrics if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; known: {sorted(METRICS)}")
    models = semantic_models(cfg)
    keys = _output_names(group_by, grain)
    results = []
    by_model: dict[str, list[str]] = {}
    for name in metrics:
        by_model.setdefault(METRICS[name].model, []).append(name)
    for model_name, names in by_model.items():
        model = models[model_name]
        plain = [n for n in names if METRICS[n].kind != "cumulative"]
        parts = []
        if plain:
            parts.append(_simple_and_derived(schema, model, plain, group_by, grain))
        for n in names:
            if METRICS[n].kind == "cumulative":
                parts.append(_cumulative(schema, model, METRICS[n], group_by, grain, period_agg))
        results.append(drill_across(parts, keys) if len(parts) > 1 else parts[0])
    combined = drill_across(results, keys) if len(results) > 1 else results[0]
    return combined.select(*keys, *metrics)
