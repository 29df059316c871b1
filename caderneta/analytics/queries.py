"""Entry points that run each analysis on the raw tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caderneta.analytics import (
    audits,
    identity,
    loyalty,
    peers,
    referrals,
    services,
    value,
)
from caderneta.business import DEFAULT_REPORT_DATE
from caderneta.ingest.sheets import validate_latest_sheets
from caderneta.models.books import Books
from caderneta.models.staging import with_price_totals
from caderneta.sources.exports import read_exports
from caderneta.sources.settings import read_settings
from caderneta.sources.warehouse import Warehouse


def lapsed_clients(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return a win-back list of registered clients inactive for over 30 days, with their spend and top service."""
    books = Books.from_folder(spark, data_dir)
    return loyalty.lapsed(
        books.clients, with_price_totals(books.sales, books.prices), report_date
    )


def visit_intervals(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute each returning client's visit intervals and expected next visit date."""
    return loyalty.compute_visit_intervals(
        Books.from_folder(spark, data_dir).sales, report_date
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    return loyalty.compute_cohort_activity(
        Books.from_folder(spark, data_dir).priced_sales, report_date
    )


def monthly_client_flow(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count new, retained, reactivated and churned buyers per month."""
    return loyalty.compute_monthly_retention(
        Books.from_folder(spark, data_dir).sales, report_date
    )


def approx_active_clients(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Estimate distinct buyers per day and over a rolling window of that day and the preceding 30 days."""
    return loyalty.estimate_active_clients(
        Books.from_folder(spark, data_dir).sales, report_date
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return value.with_rfm_scores(
        value.compute_rfm_metrics(
            Books.from_folder(spark, data_dir).priced_sales, report_date
        )
    )


def ltv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by lifetime value, with the cumulative share of revenue."""
    return value.compute_revenue_concentration(
        Books.from_folder(spark, data_dir).priced_sales
    )


def top_clients_per_bairro(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the top five clients by lifetime value in each neighbourhood."""
    return value.rank_neighbourhood_vips(
        Books.from_folder(spark, data_dir).dashboard(report_date)
    )


def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of lifetime value per neighbourhood, for setting VIP thresholds."""
    return value.compute_neighbourhood_quantiles(
        Books.from_folder(spark, data_dir).dashboard(DEFAULT_REPORT_DATE)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale lines and revenue by month, neighbourhood and service, with subtotals at every level."""
    books = Books.from_folder(spark, data_dir)
    return services.rollup(books.sales, books.prices, books.clients)


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, revenue and distinct clients by weekday and hour, for staff planning."""
    return services.compute_hourly_demand(
        Books.from_folder(spark, data_dir).priced_sales
    )


def service_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's monthly sales, revenue share, rank and month-over-month revenue change."""
    return services.compute_monthly_mix(Books.from_folder(spark, data_dir).priced_sales)


def services_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for pairs of services a client buys on the same day, for designing bundles."""
    return services.compute_service_pair_lift(Books.from_folder(spark, data_dir).sales)


def sales_at_dated_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale with the price in effect on the sale date."""
    books = Books.from_folder(spark, data_dir)
    return services.join_prices_as_of(books.sales, books.prices)


def referred_vs_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buyers, repeat buyers and revenue between referred and direct clients."""
    books = Books.from_folder(spark, data_dir)
    return referrals.compare_referred_and_direct(
        books.registrations, books.priced_sales
    )


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each client's root referrer and flag circular referral chains."""
    return referrals.resolve_referral_chains(Books.from_folder(spark, data_dir).clients)


def referral_downline_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each referrer's referred clients and their revenue, at any depth."""
    books = Books.from_folder(spark, data_dir)
    return referrals.compute_downline_value(books.clients, books.priced_sales)


def referral_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each phone's influence in the referral graph using PageRank."""
    return referrals.compute_pagerank(Books.from_folder(spark, data_dir).clients)


def client_versions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish and return the history of each client's name and neighbourhood, with validity periods."""
    versions = identity.versions(Books.from_folder(spark, data_dir).registrations)
    return Warehouse(spark, warehouse_dir).table("client_versions").replace(versions)


def client_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each phone to a person, with lifetime value summed across that person's phones."""
    books = Books.from_folder(spark, data_dir)
    return identity.resolve_identities(books.clients, books.priced_sales)


def qualidade_dados(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparseable keys, dates and amounts in the raw tables."""
    return audits.audit_cell_quality(Books.from_folder(spark, data_dir).read_raw)


def mart_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly join fan-out in the marts caused by duplicate price and client rows."""
    books = Books.from_folder(spark, data_dir)
    return audits.audit_join_fanout(
        with_price_totals(books.sales, books.prices), books.clients
    )


def unregistered_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones with sales but no row in the client sheet, and suggest a likely registered match."""
    books = Books.from_folder(spark, data_dir)
    return audits.find_unregistered_phones(books.priced_sales, books.clients)


def unpriced_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services recorded at zero because they have no valid price, and suggest the closest priced name."""
    books = Books.from_folder(spark, data_dir)
    return audits.find_unpriced_services(books.sales, books.prices)


def double_submitted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate sales: the same phone and service repeated within two minutes."""
    return audits.find_duplicate_submissions(Books.from_folder(spark, data_dir).sales)


def approx_shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones whose high share of sales distorts client rankings, such as a front-desk number."""
    return audits.find_shared_phones(Books.from_folder(spark, data_dir).sales)


def peer_benchmark(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Benchmark each reported business against its business type on average ticket, monthly revenue and lapsed share."""
    books = validate_latest_sheets(read_exports(spark, data_dir)).books()
    return peers.benchmark(
        peers.compute_business_metrics(
            books, read_settings(spark, data_dir), report_date
        )
    )
