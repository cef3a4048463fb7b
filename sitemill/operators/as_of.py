"""As-of join: match each event to the state of its key at event time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from sitemill.operators.joins import lookup_join
from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.plans.workspace import materialize


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_order: tuple[str, str],
    state_order: tuple[str, str],
) -> DataFrame:
    """Left join each event to the latest state for its key that started at or before the event.

    Each order is a timestamp column and a unique ID used as a tiebreaker. Events and states are
    unioned into one timeline per key, where a running count of states gives a version number.
    Joining on that version matches at most one state per event, avoiding row explosion on hot keys.
    """

    def to_timeline(
        df: DataFrame, order_by: tuple[str, str], payload_col: str
    ) -> DataFrame:
        payload = struct(*(column for column in df.columns if column != key))
        entries = df.select(key, *order_by, lit(payload_col == "_event"), payload)
        return entries.toDF(key, "_at", "_id", "_is_event", payload_col)

    timeline = to_timeline(events, event_order, "_event").unionByName(
        to_timeline(states, state_order, "_state").filter(col(key).isNotNull()),
        allowMissingColumns=True,
    )
    totals = {"_version": (~col("_is_event")).cast("int")}
    versioned = materialize(
        with_lags_and_running_totals(
            timeline, [key], ["_at", "_is_event", "_id"], totals=totals
        )
    )
    states_df = versioned.filter("NOT _is_event").select(key, "_version", "_state.*")
    events_df = (
        versioned.filter("_is_event")
        .select(key, "_version", "_event.*")
        .select(*events.columns, "_version")
    )
    return lookup_join(events_df, states_df, [key, "_version"], "left").drop("_version")
