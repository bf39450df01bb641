"""Incremental maintenance of staged charges, monthly premiums and the reconciliation.

The stored charge state is staged charges plus each row's ``ingested_at``: with it, the
newest-version order used by full staging is a total order on row content, so merging a
batch into the state gives exactly the rows full staging would give over all charges
received so far, and applying the same batch twice changes nothing.

A batch only touches the IDs it carries. The stored state is kept in parts by UTC
month of ``created_at``. To merge a batch, a scan of just the ID and time columns finds
the months holding versions the batch replaces; only those months and the months of the
batch's own rows are read, re-ranked and rewritten. Only these months are recomputed in
the monthly premiums and the reconciliation.

Small batches in a row would rewrite the same months again and again. They can be kept as
arrivals until these are several times as large as the state: it then grows as much with each
merge, and all earlier merges together move less than the last one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.functions import dates as D
from premia.operators.dedup import latest_per_key
from premia.plans import finance
from premia.sources.schemas import MONEY, PREMIUM_CHARGES
from premia.sources.sinks import TableStore, new_run_id

STATE_TABLE = "charge_state"
STATE_COLUMNS = [*finance.STAGED_CHARGE_COLUMNS, "ingested_at"]
STATE_PART = "state_month"
NO_MONTH = "none"
VERSION_COLUMNS = ["transaction_id", "created_at", "charged_party", "premium_amount", "premium_currency", "raw_status", "ingested_at"]
STATE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("created_date_utc", T.DateType()),
    T.StructField("created_date_berlin", T.DateType()),
    T.StructField("charged_party", T.StringType()),
    T.StructField("premium_amount", MONEY),
    T.StructField("premium_currency", T.StringType()),
    T.StructField("raw_status", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

ARRIVALS_TABLE = "charge_arrivals"
#: Arrivals of a backlog are merged when they take this many times the bytes of the state.
MERGE_SIZE = 4
# The memo text isn't used.
ARRIVAL_SCHEMA = T.StructType([field for field in PREMIUM_CHARGES.fields if field.name != "memo"])


def state_month(created_at: Column) -> Column:
    """The state part of a row: its UTC created month, or 'none' without a time."""
    return F.coalesce(D.year_month(D.utc_date(created_at)), F.lit(NO_MONTH))


def initial_state(raw: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Charge state over ``raw``: staged charges that keep their load time."""
    return merge_batch(raw.sparkSession.createDataFrame([], STATE_SCHEMA), raw, cfg).state


@dataclass(frozen=True)
class MergeResult:
    state: DataFrame          # the whole new state


def merge_batch(state: DataFrame, batch_raw: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> MergeResult:
    """Merge raw batch rows into the state: newest version per ID, as in full staging."""
    both = state.select(*VERSION_COLUMNS).unionByName(finance.clean_charges(batch_raw, cfg).select(*VERSION_COLUMNS))
    # Derived values are worked out afterwards, so that they aren't shuffled.
    newest = latest_per_key(both, "transaction_id", finance.latest_version_order())
    return MergeResult(newest.withColumns(finance.derived_values(cfg)).select(*STATE_COLUMNS))


def in_months(month: Column, months: Sequence[str]) -> Column:
    """Whether a 'YYYY-MM' text, or NULL for rows without a time, is one of the state's parts."""
    return F.coalesce(month, F.lit(NO_MONTH)).isin(list(months))


def refresh_monthly(stored_monthly: DataFrame, content: DataFrame, touched: Sequence[str]) -> DataFrame:
    """Monthly premiums with the touched months recomputed from ``content``, their charges."""
    recomputed = finance.monthly_premiums(finance.transaction_fact(
        finance.premium_ledger(content.select(*finance.STAGED_CHARGE_COLUMNS))), sort=False)
    return stored_monthly.where(~in_months(F.col("month"), touched)).unionByName(recomputed)


def refresh_reconciliation(stored_recon: DataFrame, monthly: DataFrame, close: DataFrame, touched: Sequence[str],
                           cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reconciliation with the touched months recomputed."""
    recomputed = finance.reconciliation_rows(*[df.where(in_months(F.col("month"), touched)) for df in (monthly, close)], cfg)
    return stored_recon.where(~in_months(F.col("month"), touched)).unionByName(recomputed).orderBy("party_name", "month")


def _write_state(store: TableStore, run: str, content: DataFrame, touched: list[str]) -> dict[str, str | None]:
    return store.write_parts(run, STATE_TABLE, content.withColumn(STATE_PART, state_month(F.col("created_at"))),
                             STATE_PART, touched)


def _months_of(df: DataFrame) -> list[str]:
    """Distinct state months of ``df`` (at most one value per calendar month)."""
    return sorted(r[0] for r in df.select(state_month(F.col("created_at"))).distinct().collect())


@dataclass(frozen=True)
class StoredMerge:
    touched_parts: list[str]
    content: DataFrame        # the new content of the touched parts


def merge_into_store(store: TableStore, batch_raw: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> StoredMerge:
    """Merge a batch into the stored state, reading and rewriting only touched months."""
    touched = _months_of(batch_raw.where(F.col("transaction_id").isNotNull()))
    others = [part for part in store.current_parts(STATE_TABLE) if part not in touched]
    if others:
        # Equal hashes of different IDs would only have one more month rewritten.
        id_hash = F.xxhash64("transaction_id").alias("id_hash")
        stored = store.read_parts(STATE_TABLE, others, STATE_SCHEMA).select(id_hash, "created_at")
        touched = sorted({*touched, *_months_of(stored.join(batch_raw.select(id_hash).distinct(), "id_hash", "left_semi"))})
    old = store.read_parts(STATE_TABLE, touched, STATE_SCHEMA)
    return StoredMerge(touched, merge_batch(old, batch_raw, cfg).state)


def initialize_tables(store: TableStore, raw: DataFrame, close: DataFrame | None = None,
                      cfg: ReportingConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Build and publish the charge state, monthly premiums and (given the close) the
    reconciliation over ``raw``."""
    run = new_run_id()
    parts = _write_state(store, run, initial_state(raw, cfg), _months_of(raw.where(F.col("transaction_id").isNotNull())))
    written = store.spark.read.schema(STATE_SCHEMA).parquet(*[p for p in parts.values() if p]) \
        if any(parts.values()) else store.spark.createDataFrame([], STATE_SCHEMA)
    staged = written.select(*finance.STAGED_CHARGE_COLUMNS)
    monthly = store.write(run, "monthly_premiums",
                          finance.monthly_premiums(finance.transaction_fact(finance.premium_ledger(staged), cfg)))
    tables = {"monthly_premiums": monthly}
    if close is not None:
        tables["premium_reconciliation"] = store.write(
            run, "premium_reconciliation", finance.premium_reconciliation(monthly, close, cfg))
    store.commit(run, list(tables), parts={STATE_TABLE: parts})
    return {STATE_TABLE: store.read(STATE_TABLE, STATE_SCHEMA), **tables}


def upsert_staged_charges(store: TableStore, batch_raw: DataFrame,
                          cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge a batch into the stored charge state and publish it; returns staged rows.

    The monthly premiums that the batch touches are refreshed in the same commit.
    """
    return apply_charge_batch(store, batch_raw, None, cfg)[STATE_TABLE].select(*finance.STAGED_CHARGE_COLUMNS)


def keep_arrivals(store: TableStore, batch_raw: DataFrame) -> None:
    """Store raw batch rows until the next merge_arrivals."""
    run = new_run_id()
    store.write(run, ARRIVALS_TABLE, batch_raw.select(*ARRIVAL_SCHEMA.names))
    store.commit(run, [], parts={ARRIVALS_TABLE: {run: store.version_path(ARRIVALS_TABLE, run)}})


def merge_arrivals(store: TableStore, close: DataFrame | None = None, cfg: ReportingConfig = DEFAULT_CONFIG,
                   only_if_large: bool = False) -> None:
    """Merge all kept arrivals into the tables; ``only_if_large`` waits until they are
    ``MERGE_SIZE`` times as large as the state.

    A stop between publishing the tables and marking the arrivals as merged has them merged again,
    which changes nothing.
    """
    kept = store.current_parts(ARRIVALS_TABLE)
    if not kept or only_if_large and store.stored_bytes(ARRIVALS_TABLE) < MERGE_SIZE * store.stored_bytes(STATE_TABLE):
        return
    apply_charge_batch(store, store.read_parts(ARRIVALS_TABLE, list(kept), ARRIVAL_SCHEMA), close, cfg)
    store.commit(new_run_id(), [], parts={ARRIVALS_TABLE: dict.fromkeys(kept)})


def apply_charge_batch(store: TableStore, batch_raw: DataFrame, close: DataFrame | None = None,
                       cfg: ReportingConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Merge a batch and refresh the monthly premiums (and, given the close, the
    reconciliation) it touches.

    The first batch into an empty store initializes the tables. All new versions are
    published in one commit, so a failure leaves the previous versions current and a
    retry of the same batch gives the same tables.
    """
    if not store.exists(STATE_TABLE):
        return initialize_tables(store, batch_raw, close, cfg)
    run = new_run_id()
    stored = merge_into_store(store, batch_raw, cfg)
    touched = stored.touched_parts
    parts = _write_state(store, run, stored.content, touched)
    new_paths = [p for p in parts.values() if p]
    content = store.spark.read.schema(STATE_SCHEMA).parquet(*new_paths) if new_paths \
        else store.spark.createDataFrame([], STATE_SCHEMA)
    monthly = store.write(run, "monthly_premiums",
                          refresh_monthly(store.read("monthly_premiums"), content, touched)
                          .orderBy("month", "party_name"))
    tables = {"monthly_premiums": monthly}
    if close is not None:
        tables["premium_reconciliation"] = store.write(
            run, "premium_reconciliation",
            refresh_reconciliation(store.read("premium_reconciliation"), monthly, close, touched, cfg))
    store.commit(run, list(tables), parts={STATE_TABLE: parts})
    return {STATE_TABLE: store.read(STATE_TABLE, STATE_SCHEMA), **tables}
