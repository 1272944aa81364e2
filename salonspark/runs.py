"""Ready-to-run reports: each function reads the salon tables from a Parquet folder and returns
one report as a lazy DataFrame.  These are the library's command-level entry points; the report
functions they call take DataFrames and can be used on tables from any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salonspark.plans import (
    approx,
    bookings,
    claims,
    clean_tables,
    clients,
    corrections,
    daily,
    erasure,
    insights,
    jobs,
    models,
    monthly,
    offers,
    presentation,
    quality,
    rankings,
    same_person,
    sequences,
    sql,
    summary,
    trends,
)
from salonspark.session import work_folder
from salonspark.sources.parquet import read_table, read_tables


def daily_client_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_client_revenue(read_tables(spark, folder))


def daily_client_revenue_head10(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_client_revenue_head(read_tables(spark, folder), 10)


def daily_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_total_revenue(read_tables(spark, folder))


def daily_total_revenue_head10(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_total_revenue_head(read_tables(spark, folder), 10)


def monthly_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_analysis(read_tables(spark, folder))


def work_time_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.work_time_analysis(read_tables(spark, folder))


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.monthly_summary(read_tables(spark, folder))


def top_procedure_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_procedure_monthly(read_tables(spark, folder))


def top_procedure_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_procedure_by_revenue(read_tables(spark, folder))


def procedure_month_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.procedure_month_ranking(read_tables(spark, folder))


def popular_procedure_type(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.popular_procedure_type(read_tables(spark, folder))


def client_month_activity(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.client_month_activity_report(read_tables(spark, folder))


def top_client_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_client_monthly(read_tables(spark, folder))


def top_client_by_spending(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_client_by_spending(read_tables(spark, folder))


def top_clients_by_procedures(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_clients_by_procedures(read_tables(spark, folder))


def top_clients_by_days(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_clients_by_days(read_tables(spark, folder))


def monthly_top_client_names(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.monthly_top_client_names(read_tables(spark, folder))


def dashboard_series(spark: SparkSession, folder: str, year: str = "2025") -> DataFrame:
    return presentation.dashboard_series(summary.monthly_summary(read_tables(spark, folder)), year)


def monthly_digest(spark: SparkSession, folder: str) -> DataFrame:
    return presentation.monthly_digest(summary.monthly_summary(read_tables(spark, folder)))


def highlights(spark: SparkSession, folder: str) -> DataFrame:
    return presentation.highlights(summary.monthly_summary(read_tables(spark, folder)))


def highlights_chronological(spark: SparkSession, folder: str) -> DataFrame:
    return presentation.highlights(summary.monthly_summary(read_tables(spark, folder)), chronological=True)


def monthly_metrics_long(spark: SparkSession, folder: str) -> DataFrame:
    return presentation.metrics_long_form(summary.monthly_summary(read_tables(spark, folder)))


def monthly_metrics_wide(spark: SparkSession, folder: str) -> DataFrame:
    return presentation.metrics_wide_form(summary.monthly_summary(read_tables(spark, folder)))


# --- data quality ---------------------------------------------------------------------------


def orphan_sessions_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_sessions_monthly(read_tables(spark, folder))


def session_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.session_exact_copies(read_tables(spark, folder))


def session_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return quality.session_corrections(read_tables(spark, folder))


def late_entries_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_entries_monthly(read_tables(spark, folder))


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_dimension_keys(read_tables(spark, folder))


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_format_profile(read_tables(spark, folder))


def namesake_clients(spark: SparkSession, folder: str) -> DataFrame:
    return quality.namesake_clients(read_tables(spark, folder))


def price_list_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.price_list_anomalies(read_tables(spark, folder))


# --- insights -------------------------------------------------------------------------------


def weekday_load(spark: SparkSession, folder: str) -> DataFrame:
    return insights.weekday_load(read_tables(spark, folder))


def visit_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return insights.visit_size_distribution(read_tables(spark, folder))


def procedure_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return insights.procedure_pair_cooccurrence(read_tables(spark, folder))


def service_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return insights.service_mix_monthly(read_tables(spark, folder))


def service_yield(spark: SparkSession, folder: str) -> DataFrame:
    return insights.service_yield(read_tables(spark, folder))


def yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return insights.yearly_summary(read_tables(spark, folder))


def top_clients_by_spend(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return insights.top_clients_by_spend(read_tables(spark, folder), k)


def busiest_days(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return insights.busiest_days(read_tables(spark, folder), k)


def new_vs_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return insights.new_vs_returning_monthly(read_tables(spark, folder))


def average_check_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return insights.average_check_monthly(read_tables(spark, folder))


# --- clients and trends ---------------------------------------------------------------------


def client_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return clients.client_lifetime_value(read_tables(spark, folder))


def client_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return clients.client_retention_cohorts(read_tables(spark, folder))


def lapsed_regular_clients(spark: SparkSession, folder: str) -> DataFrame:
    return clients.lapsed_regular_clients(read_tables(spark, folder))


def client_visit_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return clients.client_visit_intervals(read_tables(spark, folder))


def client_favourite_service(spark: SparkSession, folder: str) -> DataFrame:
    return clients.client_favourite_service(read_tables(spark, folder))


def acquisition_services(spark: SparkSession, folder: str) -> DataFrame:
    return clients.acquisition_services(read_tables(spark, folder))


def revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return trends.revenue_running_total(read_tables(spark, folder))


def revenue_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.revenue_month_over_month(read_tables(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return trends.revenue_reconciliation(read_tables(spark, folder))


# --- booking requests -----------------------------------------------------------------------


def claims_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return claims.claims_dedup(read_table(spark, folder, "claims"))


def claim_outcome_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return claims.claim_outcome_monthly(read_tables(spark, folder))


def claim_fulfilment_match(spark: SparkSession, folder: str) -> DataFrame:
    return claims.claim_fulfilment_match(read_tables(spark, folder))


def claim_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return claims.claim_channel_mix(read_tables(spark, folder))


def claim_amount_parse(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Parsed amounts of every claims row; rows that cannot be read are also written to a quarantine table."""
    parsed = claims.claim_amount_parse(read_table(spark, folder, "claims"))
    claims.write_amount_quarantine(parsed, quarantine_path or work_folder(spark, "claim_amount_quarantine"))
    return parsed


def claim_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return claims.claim_lead_time(read_tables(spark, folder))


def open_claims_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return claims.open_claims_backlog(read_tables(spark, folder))


def client_no_show_history(spark: SparkSession, folder: str, min_no_shows: int = 2) -> DataFrame:
    return claims.client_no_show_history(read_tables(spark, folder), min_no_shows)


def claims_comment_terms(spark: SparkSession, folder: str) -> DataFrame:
    return claims.claims_comment_terms(read_tables(spark, folder))


def missed_bookings_recovery(spark: SparkSession, folder: str, span: int = 30) -> DataFrame:
    return bookings.missed_bookings_recovery(read_tables(spark, folder), span)


def reminder_effect(spark: SparkSession, folder: str) -> DataFrame:
    return bookings.reminder_effect(read_table(spark, folder, "claims"), read_table(spark, folder, "reminders"))


def service_recommendations(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return offers.service_recommendations(read_tables(spark, folder), k)


def service_sequences(spark: SparkSession, folder: str, min_share: float = 0.2) -> DataFrame:
    return sequences.service_sequences(read_tables(spark, folder), min_share)


def same_person_cards(spark: SparkSession, folder: str) -> DataFrame:
    return same_person.same_person_cards(read_tables(spark, folder).clients)


def revenue_correction_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.revenue_correction_bridge(read_tables(spark, folder))


def monthly_summary_changes(spark: SparkSession, folder: str, known_at: str = "2025-10-01 00:00:00") -> DataFrame:
    return corrections.monthly_summary_changes(read_tables(spark, folder), known_at)


# --- jobs that write tables -----------------------------------------------------------------


def sessions_monthly_archive(spark: SparkSession, folder: str, archive_folder: str | None = None) -> DataFrame:
    """Archives the sessions partitioned by month key; returns rows and entry-time range per partition."""
    target = archive_folder or work_folder(spark, "sessions_archive")
    return jobs.sessions_monthly_archive(spark, read_table(spark, folder, "sessions"), target)


def sessions_validation_quarantine(
    spark: SparkSession, folder: str, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Validates every session row; valid rows go to a clean table, rejected ones to a quarantine."""
    clean = clean_path or work_folder(spark, "sessions_clean")
    quarantine = quarantine_path or work_folder(spark, "sessions_quarantine")
    jobs.write_validated_sessions(jobs.validate_sessions(read_tables(spark, folder, with_claims=False)), clean, quarantine)
    return jobs.read_validated_sessions(spark, quarantine)


def clean_star_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes clean linked sessions, price list and client list, and returns the clean sessions."""
    return clean_tables.load_clean_tables(spark, read_tables(spark, folder), target or work_folder(spark, "clean_tables"))


def expired_client_data_erasure(
    spark: SparkSession, folder: str, target: str | None = None, cutoff: str = "2024-01-01 00:00:00"
) -> DataFrame:
    """Writes cards, requests and reminders without the personal text of clients long gone; returns the log."""
    t, reminders = read_tables(spark, folder), read_table(spark, folder, "reminders")
    root = target or work_folder(spark, "erasure")
    return erasure.erase_expired_clients(spark, t.clients, t.sessions, t.claims, reminders, root, cutoff)


# --- approximate reports --------------------------------------------------------------------


def approx_unique_clients_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_clients_monthly(read_tables(spark, folder))


def approx_top_procedures(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_procedures(read_tables(spark, folder))


def approx_daily_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_revenue_quantiles(read_tables(spark, folder))


# --- user SQL and models --------------------------------------------------------------------


def sql_over_tables(spark: SparkSession, folder: str, statement: str | None = None) -> DataFrame:
    """A user's SQL over the tables of `folder`; by default the procedures sold by price band."""
    return sql.sql_over_tables(spark, read_tables(spark, folder), statement or sql.PRICE_BANDS_SQL)


def monthly_revenue_forecast(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    return models.monthly_revenue_forecast(read_tables(spark, folder), horizon)


def client_segments(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    return models.client_segments(read_tables(spark, folder), k)


def no_show_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.no_show_risk(read_tables(spark, folder))
