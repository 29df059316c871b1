"""Signup conversions: registrations followed by a sale within a week, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.functions.dates import SECONDS_PER_DAY, is_in_dates, month_of
from caderneta.models.staging import filter_with_phone_key
from caderneta.operators.lineage import materialize_measured
from caderneta.operators.timelines import count_events_after
from caderneta.streaming.runner import StreamRunner

TABLE = "live_conversions"
EVENTS_TABLE = "live_client_events"

CONVERSION_DAYS = 7


def maintain_conversions(
    runner: StreamRunner, registrations: DataFrame, sales: DataFrame
) -> DataFrame:
    """Maintain and return the sale count and first sale in the conversion window, per phone and signup time.

    Both streams are appended to one events table. Each batch reads its phones' history for the months within
    a week of its events, then recomputes the signups whose conversion window lies entirely in those months.
    """
    conversions = runner.warehouse.table(TABLE, keys=["cliente_id", "signup_time"])
    events_table = runner.warehouse.table(EVENTS_TABLE, partition_by="month_start")
    is_signup = F.col("is_signup")
    event_time = F.col("time")

    def to_events(df: DataFrame, time_col: str, signup: bool) -> DataFrame:
        return filter_with_phone_key(
            df, F.col(time_col).alias("time"), F.lit(signup).alias("is_signup")
        ).dropna()

    def month_at_offset(days: int) -> Column:
        return month_of(F.date_add(F.to_date(event_time), days))

    def update_conversions(batch_df: DataFrame, batch_id: str) -> None:
        event_counts = batch_df.groupBy("cliente_id", event_time, is_signup).agg(
            F.count("*").alias("events")
        )
        window_months = F.array(
            month_at_offset(-CONVERSION_DAYS), month_at_offset(CONVERSION_DAYS)
        ).cast("array<string>")
        new_events, months = materialize_measured(
            event_counts, F.array_distinct(F.flatten(F.collect_set(window_months)))
        )
        has_history = events_table.exists()
        events_table.append(
            new_events.withColumn("month_start", month_of(event_time)), batch_id
        )

        phones = new_events.select("cliente_id").distinct()
        events = (
            events_table.read(where=is_in_dates("month_start", months), among=phones)
            if has_history
            else new_events
        )
        is_window_covered = is_in_dates(month_at_offset(CONVERSION_DAYS), months)
        signups = (
            events.filter(is_signup & is_window_covered)
            .select("cliente_id", event_time.alias("anchor"))
            .distinct()
        )
        updates = count_events_after(
            signups,
            events.filter(~is_signup),
            "cliente_id",
            CONVERSION_DAYS * SECONDS_PER_DAY,
        )
        conversions.upsert(
            updates.toDF("cliente_id", "signup_time", "qtd", "first_sale"), batch_id
        )

    stream = to_events(registrations, "signup_time", signup=True).union(
        to_events(sales, "data_venda", signup=False)
    )
    runner.run(conversions.name, stream, update_conversions)
    return conversions.read()
