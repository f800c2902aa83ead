"""Streaming jobs that incrementally recompute verdicts for the rows affected by each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest
from pyspark.sql.streaming import StreamingQuery

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import COLUMN, COUNTERS, ROW_KEY_FIELDS, VERDICTS
from mirrorproof.operators.edits import (
    ROW_FAMILY_FIELDS,
    cells_as_states,
    merge_changed_states,
    apply_tombstones,
    edits_as_states,
    get_family_deletes,
    merge_states,
)
from mirrorproof.operators.sides import pair_columns
from mirrorproof.operators.verdicts import (
    TIMESTAMP_EXPRS,
    count_verdicts,
    filter_differing_columns,
    with_verdicts,
)
from mirrorproof.plans.staging import stage
from mirrorproof.sources.saved import WRITE_NUMBER, KeyedTable, SavedTable
from mirrorproof.streaming.job import StreamJob

DIFFERENCE_COLUMNS = (*COLUMN, "source_ts", "peer_ts")


class Differences(KeyedTable):
    """Stores the columns that differ between source and peer, which fully determine the verdicts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, f"{folder}/differences", DIFFERENCE_COLUMNS, _consolidate_differences
        )

    def update(self, paired_df: DataFrame, batch_number: int) -> DataFrame:
        """Apply the new state of the paired columns and return them with their timestamps.

        Their previous entries are retracted. If the input includes ``former_peer`` (for an
        unchanged source), retractions are derived from it without reading the table. In that case,
        columns that match both before and after the update are omitted from the result.
        """
        if "former_peer" in paired_df.columns:
            unpivot_expr = "stack(2, peer, 1L, former_peer, -1L) AS (peer, weight)"
            changes = stage(
                filter_differing_columns(
                    paired_df.selectExpr(*COLUMN, "source", unpivot_expr)
                )
            )
            entries_df = changes.frame
        else:
            changes = stage(
                paired_df.selectExpr(
                    *COLUMN, *TIMESTAMP_EXPRS, "NOT source <=> peer AS differs"
                )
            )
            entries_df = changes.frame.where("differs").selectExpr(
                *DIFFERENCE_COLUMNS, "1L AS weight"
            )
            if self.exists(batch_number):
                existing_df = self.read(
                    batch_number, changes.select(*COLUMN), merged=False
                )
                entries_df = entries_df.union(
                    existing_df.selectExpr(*DIFFERENCE_COLUMNS, "-weight")
                )
        self.upsert(_consolidate_differences(entries_df), batch_number)
        return changes.frame


class LiveVerdicts(StreamJob):
    """Maintains a verdict per source row in ``<folder>/report`` as source and peer cells arrive.

    A streaming aggregation stores the latest cells and emits only the columns a batch changes. This
    avoids rereading entire rows, even if every batch updates the widest one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.differences = Differences(spark, folder)
        self.report = KeyedTable(
            spark, f"{folder}/report", ROW_KEY_FIELDS, _get_latest_verdicts
        )

    def combine(self, source: DataFrame, peer: DataFrame) -> DataFrame:
        return pair_columns(source, peer)

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        changes_df = self.differences.update(batch_df, batch_number)
        affected_rows = stage(
            changes_df.groupBy(*ROW_KEY_FIELDS).agg(
                *aliased_columns(on_source="count(source_ts) > 0")
            )
        )
        verdicts_df = with_verdicts(
            affected_rows.frame,
            self.differences.read(
                batch_number + 1, affected_rows.select(*ROW_KEY_FIELDS)
            ),
        )
        self.report.upsert(
            verdicts_df.select(*ROW_KEY_FIELDS, "verdict", "on_source"), batch_number
        )

    def result(self) -> DataFrame:
        return self.report.read().where("on_source").drop("on_source")


class CatchUpVerifier(StreamJob):
    """Replays the peer's edit log against a static source, saving verdict counts after each batch.

    A family delete does not list the columns it affects, so a state store keyed by column could not
    find them. Column state is kept in a table instead, and each batch reads the affected columns.
    Only changed columns are written, and only their rows' verdicts are recomputed.
    """

    def __init__(self, source: DataFrame, peer: DataFrame, folder: str):
        super().__init__(source.sparkSession, folder)
        self.snapshots = cells_as_states(source, peer)
        self.columns = KeyedTable(self.spark, f"{folder}/columns", COLUMN, merge_states)
        self.wiped = KeyedTable(
            self.spark, f"{folder}/wiped", ROW_FAMILY_FIELDS, _get_latest_family_deletes
        )
        self.differences = Differences(self.spark, folder)
        self.report = KeyedTable(self.spark, f"{folder}/report", ROW_KEY_FIELDS)
        self.counters = SavedTable(self.spark, f"{folder}/counters")

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        if not self.counters.exists():
            self._verify_snapshots()
        return super().start(*streams, **trigger)

    def combine(self, edits_df: DataFrame) -> DataFrame:
        return edits_as_states(edits_df)

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        changes_df = self.differences.update(
            self._changed_columns(batch_df, batch_number), batch_number
        )
        affected_keys = stage(changes_df.select(*ROW_KEY_FIELDS).distinct())
        differences_df = self.differences.read(batch_number + 1, affected_keys)
        existing_df = self.report.read(batch_number, affected_keys).withColumnRenamed(
            "verdict", "old_verdict"
        )
        verdicts_df = with_verdicts(existing_df, differences_df).select(
            *ROW_KEY_FIELDS, "old_verdict", "verdict"
        )
        updates_df = stage(verdicts_df.where("verdict <> old_verdict")).frame
        self.report.upsert(updates_df.drop("old_verdict"), batch_number)

        delta_exprs = [
            f"bigint(verdict = '{v}') - bigint(old_verdict = '{v}')" for v in VERDICTS
        ]
        counts_df = self.counters.read(batch_number).union(
            updates_df.selectExpr(*delta_exprs)
        )
        totals_df = counts_df.agg(
            *aliased_columns(**{name: f"sum({name})" for name in COUNTERS})
        )
        self.counters.replace(totals_df, batch_number)

    def result(self) -> DataFrame:
        return self.counters.read()

    def _changed_columns(self, batch_df: DataFrame, batch_number: int) -> DataFrame:
        """Upsert the batch's changes and return the changed columns with old and new peer cells."""
        states = stage(merge_states(batch_df))
        edits = states.where(" AND ".join(f"{name} IS NOT NULL" for name in COLUMN))
        family_deletes = stage(get_family_deletes(states.frame))
        existing_df = self.columns.candidates(
            batch_number,
            edits.select(*COLUMN),
            family_deletes.select(*ROW_FAMILY_FIELDS),
        )
        changes = stage(merge_changed_states(existing_df, edits.frame, family_deletes))
        peer_state_exprs = (
            *COLUMN,
            "if(false, source, NULL) AS source",
            "peer",
            "deleted_ts",
        )
        self.columns.upsert(
            changes.frame.where("edited").selectExpr(*peer_state_exprs), batch_number
        )
        self.wiped.upsert(family_deletes.frame, batch_number)

        existing_deletes_df = family_deletes.frame.limit(0)
        if self.wiped.exists(batch_number):
            existing_deletes_df = self.wiped.candidates(
                batch_number, changes.select(*ROW_FAMILY_FIELDS)
            )
        current_df = changes.frame.withColumn(
            "deleted_ts", greatest("deleted_ts", "wiped_ts")
        )
        former_peer_expr = "if(known_peer.ts <= greatest(known_deleted_ts, wiped_ts), NULL, known_peer)"
        latest_deletes_df = _get_latest_family_deletes(existing_deletes_df)
        paired_df = apply_tombstones(
            current_df.drop("wiped_ts"), latest_deletes_df, former_peer=former_peer_expr
        )
        return paired_df.where("NOT peer <=> former_peer")

    def _verify_snapshots(self) -> None:
        """Initialize the tables as write 0. Counters are written last to mark completion."""
        summary_df = stage(
            _collapse_matching_columns(
                self.columns.replace(merge_states(self.snapshots), 0)
            )
        ).frame
        entries_df = summary_df.where("differs").selectExpr(
            *DIFFERENCE_COLUMNS, "1L AS weight"
        )
        source_keys_df = (
            summary_df.where("on_source").select(*ROW_KEY_FIELDS).distinct()
        )
        verdicts_df = with_verdicts(
            source_keys_df, self.differences.replace(entries_df, 0)
        ).select(*ROW_KEY_FIELDS, "verdict")
        self.counters.replace(count_verdicts(self.report.replace(verdicts_df, 0)), 0)


def _collapse_matching_columns(paired_df: DataFrame) -> DataFrame:
    """Collapse each row's matching columns into one record, so one scan yields keys and differences."""
    compared_df = paired_df.selectExpr(
        *COLUMN,
        *TIMESTAMP_EXPRS,
        "NOT source <=> peer AS differs",
        "source.ts IS NOT NULL AS on_source",
    )
    detail_exprs = {
        name: f"if(differs, {name}, NULL)"
        for name in DIFFERENCE_COLUMNS
        if name not in ROW_KEY_FIELDS
    }
    return compared_df.select(
        *ROW_KEY_FIELDS, *aliased_columns(**detail_exprs), "differs", "on_source"
    ).distinct()


def _consolidate_differences(entries: DataFrame) -> DataFrame:
    """Sum insertions (+1) and retractions (-1) per difference, dropping those that net to zero."""
    return (
        entries.groupBy(*DIFFERENCE_COLUMNS)
        .agg(*aliased_columns(weight="sum(weight)"))
        .where("weight <> 0")
    )


def _get_latest_family_deletes(records: DataFrame) -> DataFrame:
    return records.groupBy(*ROW_FAMILY_FIELDS).agg(
        *aliased_columns(wiped_ts="max(wiped_ts)")
    )


def _get_latest_verdicts(records: DataFrame) -> DataFrame:
    """Return the latest verdict per row, preserving ``on_source`` across peer-only updates."""
    aggregations = aliased_columns(
        verdict=f"max_by(verdict, {WRITE_NUMBER})", on_source="bool_or(on_source)"
    )
    return records.groupBy(*ROW_KEY_FIELDS).agg(*aggregations)
