"""Incrementally maintain a consumer's ledger totals per account and currency from daily changes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.errors import IncompleteStoreError
from snapsift.functions.evaluation import project_once
from snapsift.functions.lines import fields
from snapsift.operators.compare import compare
from snapsift.sources.stored_table import StoredTable

# An entry is entry_id|account_id|amount|currency|state|booked_on|memo; the amount has exactly two decimal places.
_ENTRY_PATTERN = r"\A(?:[^|]*\|){2}-?[0-9]{1,10}\.[0-9]{2}(?:\|[^|]*){4}\z"
_ACCOUNT, _AMOUNT, _CURRENCY = 1, 2, 3

_BALANCE_KEYS = ["account_id", "currency"]
_MONEY_TYPE = "decimal(28,2)"
_CHANGES_SCHEMA = "line string, change bigint"


def _is_entry() -> Column:
    return F.col("line").rlike(_ENTRY_PATTERN)


def aggregate_movements(changes: DataFrame) -> DataFrame:
    """Aggregate valid entries into ``n_added``, ``n_removed`` and ``total_change`` per account and currency."""
    entry_fields = F.col("fields")
    change = F.col("change")
    return (
        changes.where(_is_entry())
        .select("change", project_once(fields=fields("line")))
        .groupBy(
            entry_fields[_ACCOUNT].alias("account_id"),
            entry_fields[_CURRENCY].alias("currency"),
        )
        .agg(
            F.sum(F.greatest(change, F.lit(0))).alias("n_added"),
            F.sum(F.greatest(-change, F.lit(0))).alias("n_removed"),
            F.sum(entry_fields[_AMOUNT].cast("decimal(12,2)") * change)
            .cast(_MONEY_TYPE)
            .alias("total_change"),
        )
    )


def _compute_increments(changes: DataFrame) -> DataFrame:
    n_entries = F.col("n_added") - F.col("n_removed")
    return aggregate_movements(changes).select(
        *_BALANCE_KEYS,
        n_entries.alias("n_entries"),
        F.col("total_change").alias("total"),
    )


def _add_up(totals: DataFrame) -> DataFrame:
    total = F.sum("total").cast(_MONEY_TYPE)
    return totals.groupBy(_BALANCE_KEYS).agg(
        F.sum("n_entries").alias("n_entries"), total.alias("total")
    )


@dataclass(frozen=True)
class LedgerTotals:
    """Running totals, daily changes and quarantined malformed lines, stored under ``path``."""

    spark: SparkSession
    path: str

    @property
    def totals(self) -> StoredTable:
        schema = (
            f"account_id string, currency string, n_entries bigint, total {_MONEY_TYPE}"
        )
        return StoredTable(
            self.spark, f"{self.path}/totals", schema, _add_up, keys=_BALANCE_KEYS
        )

    def changes(self, day: date) -> StoredTable:
        """Return the table of each ``line`` whose count changed on ``day``. ``change`` is negative for removals."""
        return StoredTable(self.spark, f"{self.path}/changes/{day}", _CHANGES_SCHEMA)

    def quarantine(self, day: date) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/quarantine/{day}", _CHANGES_SCHEMA)

    def start(self, lines: DataFrame, day: date) -> None:
        """Initialize the totals from a full backup. No-op if they already exist."""
        if not self.totals.exists():
            self.totals.replace(
                _compute_increments(lines.withColumn("change", F.lit(1))),
                as_of=day.isoformat(),
            )

    def store_changes(
        self, prev_df: DataFrame, curr_df: DataFrame, prev_day: date, day: date
    ) -> None:
        """Write the diff of two backups. Unlike the standard delta, it includes changes in duplicate counts."""
        diff_df = compare(prev_df, curr_df).select(
            "line", (F.col("curr_copies") - F.col("prev_copies")).alias("change")
        )
        self.changes(day).replace(
            diff_df.where("change != 0"), since=prev_day.isoformat()
        )

    def apply(self, day: date) -> None:
        """Apply a day's stored changes to the totals. No-op if the totals already cover that day.

        Raises ``IncompleteStoreError`` unless the changes start from the totals' ``as_of`` date.
        """
        as_of = self.totals.note().get("as_of", "")
        changes = self.changes(day)
        if as_of >= day.isoformat():
            return
        if changes.note().get("since") != as_of:
            raise IncompleteStoreError(
                f"no changes lead from the totals of {as_of or 'no day'} to {day}"
            )
        self.quarantine(day).replace(changes.read().where(~_is_entry()))
        self.totals.add(_compute_increments(changes.read()), as_of=day.isoformat())

    def report(self) -> DataFrame:
        """Return the stored totals joined with the movements on their ``as_of`` date."""
        latest_changes = self.changes(
            date.fromisoformat(self.totals.note()["as_of"])
        ).read()
        joined = (
            self.totals.read()
            .join(aggregate_movements(latest_changes), _BALANCE_KEYS, "left")
            .fillna(0)
        )
        return joined.select(
            *_BALANCE_KEYS, "n_added", "n_removed", "total_change", "n_entries", "total"
        )
