"""Incremental sessionization of sales into visits. A late-arriving sale can extend a stored visit or merge two."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caderneta.functions.dates import is_in_dates, month_of
from caderneta.functions.money import money_sum
from caderneta.models.staging import filter_with_phone_key
from caderneta.operators.lineage import materialize, materialize_measured
from caderneta.operators.timelines import aggregate_time_slots, with_session_start
from caderneta.sources.warehouse import Table
from caderneta.streaming.runner import StreamRunner

TABLE = "live_visits"
_KEY = ("cliente_id", "visit_end", "month")

# Session gap: consecutive sales with the same phone key belong to one visit if they fall within this interval.
VISIT_GAP_SECONDS = 30 * 60


def maintain_visits(runner: StreamRunner, priced_sales: DataFrame) -> DataFrame:
    """Update and return the visits per phone key, with start time, end time, sale count and revenue.

    A visit is stored in every month partition it overlaps, so a micro-batch only needs to read the
    partitions around its own sales to find all affected visits, regardless of their duration.
    """
    table = runner.warehouse.table(TABLE, keys=_KEY, partition_by="month")
    valid_sales = filter_with_phone_key(
        priced_sales, "data_venda", "valor_faturamento"
    ).dropna()
    runner.run(
        table.name,
        valid_sales,
        lambda batch, batch_label: _merge(table, batch, batch_label),
    )
    return table.read(where=F.col("month") == month_of("visit_end")).drop("month")


def _merge(table: Table, sales: DataFrame, batch_label: str) -> None:
    if table.has_batch(batch_label):
        return
    aggregations = F.count("*").alias("qtd"), money_sum("valor_faturamento").alias(
        "revenue"
    )
    spans = aggregate_time_slots(
        sales, "cliente_id", "data_venda", VISIT_GAP_SECONDS, *aggregations
    )
    if not table.exists():
        table.upsert(
            _sessionize_visits(
                with_session_start(spans, "cliente_id", VISIT_GAP_SECONDS)
            ),
            batch_label,
        )
        return

    gap = F.make_dt_interval(secs=F.lit(VISIT_GAP_SECONDS))
    boundary_months = F.array(
        month_of(F.col("span_start") - gap), month_of(F.col("span_end") + gap)
    ).cast("array<string>")
    spans, affected_months = materialize_measured(
        spans, F.array_distinct(F.flatten(F.collect_set(boundary_months)))
    )
    stored_spans = (
        table.read(
            where=is_in_dates("month", affected_months),
            among=spans.select("cliente_id").distinct(),
        )
        .drop("month")
        .distinct()
        .withColumnsRenamed({"visit_start": "span_start", "visit_end": "span_end"})
    )
    is_stored = F.col("is_stored")
    all_spans = spans.withColumn("is_stored", F.lit(False)).unionByName(
        stored_spans.withColumn("is_stored", F.lit(True))
    )
    affected_spans = materialize(
        with_session_start(all_spans, "cliente_id", VISIT_GAP_SECONDS)
        .withColumn(
            "has_news",
            F.bool_or(~is_stored).over(
                Window.partitionBy("cliente_id", "session_start")
            ),
        )
        .filter("has_news")
    )
    superseded_visits = affected_spans.filter(is_stored).withColumnsRenamed(
        {"span_start": "visit_start", "span_end": "visit_end"}
    )
    table.upsert(
        _sessionize_visits(affected_spans),
        batch_label,
        deleted=_explode_by_month(superseded_visits).select(*_KEY),
    )


def _sessionize_visits(spans: DataFrame) -> DataFrame:
    sessions = spans.groupBy("cliente_id", F.col("session_start").alias("visit_start"))
    aggregations = (
        F.max("span_end").alias("visit_end"),
        F.sum("qtd").alias("qtd"),
        money_sum("revenue").alias("revenue"),
    )
    return _explode_by_month(sessions.agg(*aggregations))


def _explode_by_month(visits: DataFrame) -> DataFrame:
    start_month = month_of("visit_start")
    month_offset = F.explode(
        F.sequence(
            F.lit(0), F.months_between(month_of("visit_end"), start_month).cast("int")
        )
    )
    return visits.withColumn("month", month_offset).withColumn(
        "month", F.add_months(start_month, "month")
    )
