"""Standalone queries for each report section, computed from the tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.business import DEFAULT_REPORT_DATE
from caderneta.functions.dates import date_literal
from caderneta.models import marts
from caderneta.models.books import Books
from caderneta.operators.frames import combine_by_key
from caderneta.report import (
    audience,
    briefing,
    figures,
    goals,
    hints,
    history,
    leaders,
    log_audit,
    periods,
)
from caderneta.sources.tables import read_table
from caderneta.sources.warehouse import Warehouse


def _read_period_totals(
    spark: SparkSession, data_dir: str, report_date: date
) -> DataFrame:
    return periods.compute_period_totals(
        Books.from_folder(spark, data_dir).priced_sales, report_date
    )


def kpi_periodos(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the average ticket, plus revenue and sale counts for yesterday, this week and this month."""
    return periods.select_wide_totals(_read_period_totals(spark, data_dir, report_date))


def kpi_periodos_long(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return period totals in long format: one labelled row each for yesterday, this week and this month."""
    return periods.long(_read_period_totals(spark, data_dir, report_date))


def kpi_backfill(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return period metrics as of the start of each day up to ``report_date``."""
    return periods.backfill(
        Books.from_folder(spark, data_dir).priced_sales, report_date
    )


def top_bairro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbourhood whose clients have spent the most."""
    dashboard = Books.from_folder(spark, data_dir).dashboard(DEFAULT_REPORT_DATE)
    return combine_by_key([leaders.get_top_neighbourhood(dashboard)]).select(
        leaders.neighbourhood_label(), "total"
    )


def top_horario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest combination of weekday and period of day."""
    books = Books.from_folder(spark, data_dir)
    slot = leaders.get_peak_slot_from_sales(books.priced_sales, books.clients)
    return combine_by_key([slot]).select(
        leaders.slot_label(), F.zeroifnull("slot_lines").alias("qtd")
    )


def top_indicador(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referrer with the most referrals."""
    referrer = leaders.best_referrer(
        marts.build_referrer_mart_without_sales(
            Books.from_folder(spark, data_dir).clients
        )
    )
    return combine_by_key([referrer]).select(
        leaders.referrer_label(), "telefone_padrinho", "total_indicados"
    )


def top_clientes(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the five clients with the highest lifetime value, each marked as active or lapsed."""
    return leaders.get_vips(Books.from_folder(spark, data_dir).dashboard(report_date))


def meta_atingimento(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return this month's goal progress: percent reached, remaining amount and sales, and progress bar state."""
    books = Books.from_folder(spark, data_dir)
    aggregates = [
        periods.compute_period_totals(books.priced_sales, report_date),
        goals.get_current_goal(books.goals, report_date),
    ]
    progress = goals.with_progress(combine_by_key(aggregates))
    return progress.select(
        F.col("meta_status").alias("status"), *goals.PROGRESS_COLUMNS
    )


def monthly_goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue against the goal for every month, with the day on which each goal was reached."""
    books = Books.from_folder(spark, data_dir)
    return goals.compute_monthly_attainment(
        periods.compute_daily_totals(books.priced_sales), books.goals
    )


def segmento_idade(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return each client's marketing age band."""
    return audience.assign_age_bands(
        Books.from_folder(spark, data_dir).clients, report_date
    )


def aniversariantes(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return every registration, flagged if the birthday falls in the report month."""
    return audience.birthdays(Books.from_folder(spark, data_dir).clients, report_date)


def publico_resumo(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the client count, average age, most common age band and this month's birthdays."""
    return audience.summarize_audience(
        Books.from_folder(spark, data_dir).clients, report_date
    )


def historico_recente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest logged hints."""
    return history.get_recent_hints(read_table(spark, data_dir, history.TABLE))


def historico_metricas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's logged metrics alongside the same metrics restated from current sales."""
    logged_metrics = history.parse_logged_metrics(
        read_table(spark, data_dir, history.TABLE)
    )
    return periods.with_restated_totals(
        logged_metrics, Books.from_folder(spark, data_dir).priced_sales
    )


def report_log_audit(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count silent failures per business: missed days, duplicate runs and hint quality issues."""
    return log_audit.audit_log(
        read_table(spark, data_dir, history.BUSINESSES_TABLE), report_date
    )


def _build_log_entry(
    spark: SparkSession, data_dir: str, report_date: date
) -> DataFrame:
    columns = {
        "data_referencia": date_literal(report_date),
        "ticket_medio": periods.rounded_ticket(),
        "insight_gerado": F.lit(history.NO_HINT),
    }
    return history.build_log_entries(
        _read_period_totals(spark, data_dir, report_date).withColumns(columns),
        history.due_time(report_date),
    )


def metricas_json(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the average ticket and period metrics in the log's JSON format, without writing to the log."""
    return _build_log_entry(spark, data_dir, report_date).select(
        "data_referencia", "metricas_json"
    )


def historico_append(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Append the day's metrics to the warehouse log and return the log. A new log is seeded from ``data_dir``."""
    warehouse = Warehouse(spark, warehouse_dir)
    history.create_if_missing(
        warehouse, earlier=read_table(spark, data_dir, history.TABLE)
    )
    warehouse.table(history.TABLE).append(
        _build_log_entry(spark, data_dir, report_date)
    )
    return history.read(warehouse)


def contexto_relatorio(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the hint generator's context lines: period metrics, ticket, rankings, goal status and recent hints."""
    report, _ = figures.compute_from_books(
        Books.from_folder(spark, data_dir), report_date
    )
    return briefing.build_lines(report, historico_recente(spark, data_dir))


def report_hint(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Generate a short hint for reaching the monthly goal that does not repeat the last three."""
    books = Books.from_folder(spark, data_dir)
    report, _ = figures.compute_from_books(books, report_date)
    with_hint = hints.write_hints(
        report,
        audience.summarize_audience(books.clients, report_date),
        historico_recente(spark, data_dir),
    )
    return with_hint.select(
        "data_referencia", "tactic", F.col("insight_gerado").alias("hint")
    )
