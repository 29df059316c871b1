"""Report job: build the daily figures, VIP list, briefing, e-mail and history row from the published models."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta import alerts
from caderneta.business import BUSINESS
from caderneta.functions.dates import date_literal
from caderneta.functions.money import AMOUNT
from caderneta.models.books import filter_by_businesses
from caderneta.operators.frames import single_row
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize, scratch_scope
from caderneta.plans.build import MODELS
from caderneta.report import (
    audience,
    briefing,
    emails,
    figures,
    goals,
    history,
    leaders,
    periods,
)
from caderneta.session import run_for_each, run_concurrently
from caderneta.sources.warehouse import MissingTableError, Warehouse

FIGURES_TABLE = "report_figures"
VIPS_TABLE = "report_vips"
BRIEFING_TABLE = "report_briefing"
EMAILS_TABLE = "report_emails"

# Snapshot of the recent hints used by an incomplete report, so that a retry uses the same history.
_EARLIER_HINTS_TABLE = "report_earlier_hints"

# Takes the figures, the audience summary and the recent hints; returns the figures with ``insight_gerado``.
HintWriter = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class ReportOptions:
    """Report date and optional features for a report run.

    Without a ``hint_writer`` a placeholder is logged as the hint. Without ``settings`` no e-mail is
    rendered. ``logged_at`` defaults to the report's scheduled time.
    """

    report_date: date
    logged_at: datetime | None = None
    hint_writer: HintWriter | None = None
    settings: DataFrame | None = None


def publish_report(
    warehouse: Warehouse, options: ReportOptions, sources: DataFrame | None = None
) -> DataFrame:
    """Publish the report for one business, or for those in ``sources``, and return its figures.

    ``sources`` has ``empresa_id`` and a ``source`` that changes with that business's inputs. One history
    row is written per report date and source (or set of model versions, for a single business). The
    hint and the briefing use the history from before that row. If an optional model is unavailable,
    a partial report is published and the next run tries to complete it.
    """
    batch = f"report/{options.report_date}/{warehouse.versions(list(MODELS))}"
    businesses = None if sources is None else sources.select(BUSINESS)
    with alerts.on_failure(warehouse, "report"), scratch_scope(warehouse.spark):
        recent_hints = _get_earlier_hints(
            warehouse, options.report_date, sources, batch
        )
        if not warehouse.table(FIGURES_TABLE).is_from(batch):
            _publish_figures(warehouse, options, businesses, recent_hints, batch)
        report = warehouse.read(FIGURES_TABLE)
        figures_batch = warehouse.table(FIGURES_TABLE).manifest().batch
        if not warehouse.table(BRIEFING_TABLE).is_from(figures_batch):
            warehouse.table(BRIEFING_TABLE).replace(
                briefing.build_lines(report, recent_hints), figures_batch
            )
        if options.settings is not None:
            rendered_emails = emails.render(
                report, warehouse.read(VIPS_TABLE), options.settings
            )
            warehouse.table(EMAILS_TABLE).replace(rendered_emails, figures_batch)
        entries = history.build_log_entries(
            report, options.logged_at or history.due_time(options.report_date)
        )
        if sources is not None:
            existing_entries = history.read(warehouse, per_business=True).filter(
                _matches_report_date(options.report_date)
            )
            entries = (
                entries.join(sources, BUSINESS)
                .join(existing_entries, sources.columns, "left_anti")
                .select(*existing_entries.columns)
            )
        warehouse.table(history.TABLE).append(entries, batch)
    return report


def _matches_report_date(report_date: date) -> Column:
    return F.col("data_referencia") == date_literal(report_date)


def _get_earlier_hints(
    warehouse: Warehouse, report_date: date, sources: DataFrame | None, batch: str
) -> DataFrame:
    """Return the recent hints, excluding those logged by a previous attempt at this report."""
    if warehouse.table(_EARLIER_HINTS_TABLE).is_from(batch):
        return warehouse.read(_EARLIER_HINTS_TABLE)
    history_rows = history.read(warehouse, sources is not None)
    if sources is not None:
        history_rows = lookup_join(
            history_rows,
            sources.withColumnRenamed("source", "current"),
            [BUSINESS],
            "inner",
        )
        history_rows = history_rows.filter(
            ~(
                _matches_report_date(report_date)
                & F.col("source").eqNullSafe(F.col("current"))
            )
        )
    return history.get_recent_hints(history_rows)


def _publish_figures(
    warehouse: Warehouse,
    options: ReportOptions,
    businesses: DataFrame | None,
    recent_hints: DataFrame,
    batch: str,
) -> None:
    """Write the VIP list, then the figures with their hint. Only complete figures are tagged with the batch label."""

    def read_model(name: str) -> DataFrame:
        return filter_by_businesses(warehouse.read(name), businesses)

    report_date = options.report_date
    sales = read_model("stg_vendas")
    dashboard = read_model("mart_dashboard")
    vips, totals, (optional_parts, warnings) = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(VIPS_TABLE).replace(leaders.get_vips(dashboard), batch),
        lambda: materialize(periods.compute_period_totals(sales, report_date)),
        lambda: _read_optional_parts(warehouse, report_date, businesses),
    )
    for message in warnings:
        alerts.save_alert(warehouse, "report", alerts.INCOMPLETE, message, batch)
    if warnings:
        warehouse.table(_EARLIER_HINTS_TABLE).replace(recent_hints, batch)
    report = figures.combine_figures(
        report_date,
        vips,
        [totals, leaders.get_top_neighbourhood(dashboard), *optional_parts],
        businesses,
    )
    if options.hint_writer:
        report = options.hint_writer(
            report,
            audience.summarize_audience(read_model("stg_clientes"), report_date),
            recent_hints,
        )
    else:
        report = report.withColumn("insight_gerado", F.lit(history.NO_HINT))
    warehouse.table(FIGURES_TABLE).replace(report, None if warnings else batch)


def _read_optional_parts(
    warehouse: Warehouse, report_date: date, businesses: DataFrame | None
) -> tuple[list[DataFrame], list[str]]:
    """Return the goal, peak time slot and top referrer, with fallback values and a warning for each unreadable model."""
    unavailable = F.lit(leaders.UNAVAILABLE)
    goal_fallback = {"goal_unreadable": F.lit(True), "meta": F.lit(None).cast(AMOUNT)}
    parts_by_model = {
        "stg_metas": (
            lambda df: goals.get_current_goal(df, report_date),
            goal_fallback,
        ),
        "mart_vendas_analitica": (
            leaders.best_slot,
            {"slot": unavailable, "slot_lines": F.lit(0)},
        ),
        "mart_indicacoes": (leaders.best_referrer, {"referrer": unavailable}),
    }
    fallback_rows = single_row(warehouse.spark) if businesses is None else businesses
    warnings = []

    def compute_part(name: str) -> DataFrame:
        transform, fallback_columns = parts_by_model[name]
        try:
            return materialize(
                transform(filter_by_businesses(warehouse.read(name), businesses))
            )
        except (MissingTableError, PySparkException, Py4JJavaError) as error:
            warnings.append(f"reporting without {name}: {alerts.format_error(error)}")
            return fallback_rows.withColumns(fallback_columns)

    return (
        list(run_for_each(warehouse.spark, compute_part, parts_by_model).values()),
        warnings,
    )
