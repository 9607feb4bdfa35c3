"""Streaming linear regression of fare on trip distance."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.fitting import Line, merge_moments
from tallyline.operators import descent
from tallyline.operators.regression import fit_lines, compute_moments
from tallyline.operators.trips import points_from_lines, points_from_records
from tallyline.sources.store import TableStore
from tallyline.sources.workspace import materialize
from tallyline.streaming.runner import start_store_updates


def start_fare_fit(
    records: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the closed-form linear fit over all trips seen so far in the ``model`` table."""

    def write_model(model: DataFrame, store: TableStore) -> None:
        store.replace("model", model)

    return start_store_updates(
        fit_lines(points_from_records(records)), path, write_model, every, "complete"
    )


def start_online_descent(
    lines: DataFrame,
    path: str,
    every: str | None = None,
    settings: descent.Settings = descent.DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Run one gradient step per delivery and upsert the coefficients into the ``history`` table.

    A delivery is the set of input lines sharing a ``received_at`` value. The history stores each
    delivery's moments, so if a delivery spans micro-batches or arrives out of order, the steps
    from that point on are recomputed without rereading any trips.
    """

    def update_history(batch_df: DataFrame, store: TableStore) -> None:
        moments = compute_moments(points_from_lines(batch_df), ["received_at"])
        initial_model = settings.start
        if "history" in store:
            history = store.read("history")
            new_moments = materialize(moments, "deliveries")
            is_unaffected = (
                F.col("received_at") < new_moments.agg(F.min("received_at")).scalar()
            )
            prior_steps = history.filter(is_unaffected).orderBy(F.desc("received_at"))
            initial_model = Line(
                *(prior_steps.select(*Line._fields).first() or initial_model)
            )
            affected_moments = history.filter(~is_unaffected).select(
                new_moments.columns
            )
            moments = (
                affected_moments.unionByName(new_moments)
                .groupBy("received_at")
                .agg(*merge_moments())
            )
        steps = descent.run_online(
            moments, "received_at", replace(settings, start=initial_model)
        )
        store.upsert("history", steps, "received_at")

    return start_store_updates(
        lines.select("received_at", "line"), path, update_history, every
    )
