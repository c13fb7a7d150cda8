"""Read-only jobs over a data folder: cost views, reports, governance,
quality checks and alert tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.operators import alerts as _alerts
from costlens.operators import anomalies as _anom
from costlens.operators import bills as _bills
from costlens.operators import budgets as _budgets
from costlens.operators import chargeback as _charge
from costlens.operators import commitments as _commit
from costlens.operators import costs as _costs
from costlens.operators import deliveries as _deliv
from costlens.operators import forecast as _forecast
from costlens.operators import governance as _gov
from costlens.operators import incidents as _incidents
from costlens.operators import level_shifts as _shifts
from costlens.operators import line_items as _items
from costlens.operators import project_names as _names
from costlens.operators import quality as _quality
from costlens.operators import replay as _replay
from costlens.operators import reports as _reports
from costlens.operators import rollups as _rollups
from costlens.operators import root_causes as _causes
from costlens.operators import spelling as _spelling
from costlens.plans.views import anomaly_view, daily_view, governance_view
from costlens.sources.landing import bad_lines, latest_deliveries, parse_landing_lines
from costlens.sources.schema import RESOURCE_PREFIX
from costlens.sources.tables import billing_export, billing_family, read_table, resource_billing


# -- the cost views and their line-item inputs ---------------------------------

def daily_cost_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gross cost, credits and net cost per service, project and currency."""
    return daily_view(spark, data_dir)


def cost_by_project_and_env(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost per project and service allocated from resource labels."""
    return governance_view(spark, data_dir)


def cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily row scored against its seven-row trailing baseline."""
    return anomaly_view(spark, data_dir)


def billing_family_scan(spark: SparkSession, data_dir: str, prefix: str = RESOURCE_PREFIX) -> DataFrame:
    """All export tables whose name starts with ``prefix``, read as one, repeats kept."""
    return billing_family(billing_export(spark, data_dir), prefix)


def flat_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resource-level line item flattened with its date, keys, cost and credit total."""
    return _items.flatten_line_items(resource_billing(spark, data_dir))


def line_item_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resource-level line item tagged with environment, cost centre and tool."""
    return _items.line_item_allocation(resource_billing(spark, data_dir))


def allocate_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The governance view with its label keys and defaults taken from the rules table."""
    rules = _items.rules_from_table(read_table(spark, data_dir, "allocation_rules"))
    return _costs.cost_by_project_and_env(resource_billing(spark, data_dir), rules)


# -- cost breakdowns -----------------------------------------------------------

def monthly_cost_by_project_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gross cost, credits and net cost per project, service and currency."""
    return _costs.monthly_cost_by_project_service(resource_billing(spark, data_dir))


def cost_by_sku_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost per priced SKU."""
    return _costs.cost_by_sku_daily(resource_billing(spark, data_dir))


def cost_by_billing_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost per billing account and currency."""
    return _costs.cost_by_billing_account(resource_billing(spark, data_dir))


def credit_savings_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit savings per month, credit type and currency."""
    return _costs.credit_savings_by_type(resource_billing(spark, data_dir))


def cost_by_cost_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost per cost type and currency."""
    return _costs.cost_by_cost_type(resource_billing(spark, data_dir))


def credit_coverage_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each project's monthly gross cost covered by each credit type."""
    return _costs.credit_coverage_by_project(resource_billing(spark, data_dir))


def effective_discount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of gross cost removed by credits per service and currency."""
    return _costs.effective_discount_rate(resource_billing(spark, data_dir))


def unit_cost_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage, cost and unit cost per SKU."""
    return _costs.unit_cost_by_sku(resource_billing(spark, data_dir))


def cost_by_label(spark: SparkSession, data_dir: str, key: str = "team") -> DataFrame:
    """Monthly showback by the value of a resource label key (default ``team``)."""
    return _costs.cost_by_label(resource_billing(spark, data_dir), key)


def cost_center_chargeback_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net cost per cost centre, project and currency."""
    return _costs.cost_center_chargeback_monthly(resource_billing(spark, data_dir))


def sku_unit_price_changes(spark: SparkSession, data_dir: str, min_change_pct: float = 10.0) -> DataFrame:
    """SKUs whose monthly unit cost moved by at least 10 percent from the month before."""
    return _costs.sku_unit_price_changes(_costs.unit_cost_by_sku(resource_billing(spark, data_dir)), min_change_pct)


def cost_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subtotal of the monthly bill, from the total down to single SKUs."""
    return _rollups.cost_rollup_levels(resource_billing(spark, data_dir))


def costs_under_current_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily costs with each project's name on that day and its current one."""
    return _names.costs_under_current_names(resource_billing(spark, data_dir))


# -- dashboards ----------------------------------------------------------------

def cost_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total gross cost, credits and net cost per currency."""
    return _reports.cost_scorecard(daily_view(spark, data_dir))


def project_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project's share of net cost within its currency."""
    return _reports.project_share(daily_view(spark, data_dir))


def service_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost series per service across projects."""
    return _reports.service_trend(daily_view(spark, data_dir))


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored daily row with spikes marked red or yellow."""
    return _reports.anomaly_report_sorted(anomaly_view(spark, data_dir))


def showback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and share per environment and cost centre."""
    return _reports.showback(governance_view(spark, data_dir))


def slice_costs(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-04-01",
    end: str = "2026-04-30",
    project_id: str = "atlas-shared-services",
) -> DataFrame:
    """The anomaly view cross-filtered by dates and project, baselines unchanged."""
    return _reports.slice_costs(anomaly_view(spark, data_dir), start, end, project_id=project_id)


def environment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost per allocated environment."""
    return _reports.environment_daily_trend(governance_view(spark, data_dir))


def top_projects_by_net_cost(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten projects with the highest net cost per currency."""
    return _reports.top_projects_by_net_cost(resource_billing(spark, data_dir), k)


def top_cost_growth_services(
    spark: SparkSession, data_dir: str, month_a: str = "2026-05", month_b: str = "2026-06", k: int = 10
) -> DataFrame:
    """The ten series whose net cost grew most from one month to the next."""
    return _reports.top_cost_growth_services(resource_billing(spark, data_dir), month_a, month_b, k)


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly net cost per series with the change from the previous week."""
    return _reports.week_over_week_change(resource_billing(spark, data_dir))


def approx_daily_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of daily net cost per service and currency."""
    return _reports.approx_daily_cost_percentiles(daily_view(spark, data_dir))


# -- governance ----------------------------------------------------------------

def untagged_spend_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net cost per project lacking an environment or cost-centre label."""
    return _gov.untagged_spend_by_project(resource_billing(spark, data_dir))


def iac_coverage_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each project's gross cost managed by infrastructure as code."""
    return _gov.iac_coverage_by_project(resource_billing(spark, data_dir))


def label_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource label keys in use, with near-miss spellings of allocated keys."""
    return _gov.label_key_inventory(resource_billing(spark, data_dir), read_table(spark, data_dir, "allocation_rules"))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items whose labels give a dimension two values, per project and dimension."""
    return _gov.conflicting_labels(resource_billing(spark, data_dir))


def project_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost whose resource environment disagrees with the project's label."""
    return _gov.project_label_mismatch(resource_billing(spark, data_dir))


def approx_distinct_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per resource label key."""
    return _gov.approx_distinct_label_values(resource_billing(spark, data_dir))


def label_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values that are probably misspellings of one another, with the one to keep."""
    return _spelling.label_spelling_groups(resource_billing(spark, data_dir))


# -- data quality ----------------------------------------------------------------

def duplicate_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows exported more than once into the same export table."""
    return _quality.duplicate_line_items(billing_export(spark, data_dir))


def export_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How current each export table of each account is."""
    return _quality.export_freshness(billing_export(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usage day, how much cost arrived over a day late."""
    return _quality.late_row_report(resource_billing(spark, data_dir))


def shard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross cost per account, day and currency in the two export families."""
    return _quality.shard_reconciliation(billing_export(spark, data_dir))


def project_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects seen under more than one name, with each name's period."""
    return _quality.project_rename_history(resource_billing(spark, data_dir))


def multi_currency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project and service series billed in more than one currency."""
    return _quality.multi_currency_series(resource_billing(spark, data_dir))


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with missing days, where a seven-row baseline spans over a week."""
    return _quality.series_gap_report(daily_view(spark, data_dir))


def latest_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the latest delivery of each landed billing file."""
    lines = read_table(spark, data_dir, "landing_lines")
    return latest_deliveries(lines).select("file_name", "line_no", "line_id", "arrived_at", "body")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that cannot be read as one billing line item."""
    return bad_lines(parse_landing_lines(read_table(spark, data_dir, "landing_lines")))


# -- anomaly analysis ------------------------------------------------------------

def flagged_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All flagged anomalies of all history with the seven alert columns."""
    return _anom.flagged_anomalies(anomaly_view(spark, data_dir))


def latest_anomalies(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """The five most recent flagged anomalies."""
    return _anom.latest_anomalies(anomaly_view(spark, data_dir), limit)


def calendar_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring against the seven previous calendar days instead of seven rows."""
    return _anom.calendar_day_anomalies(daily_view(spark, data_dir))


def anomalies_excluding_past_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring where flagged days are left out of later baselines."""
    return _anom.anomalies_excluding_past_spikes(daily_view(spark, data_dir))


def anomaly_counts_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each series was flagged, and how often red."""
    return _anom.anomaly_counts_by_series(anomaly_view(spark, data_dir))


def anomaly_recurrence_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each series is flagged on each weekday."""
    return _anom.anomaly_recurrence_by_weekday(anomaly_view(spark, data_dir))


def daily_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, rows scored, flagged, flagged red and without baseline."""
    return _anom.daily_anomaly_counts(anomaly_view(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies, red anomalies and series each threshold pair would flag."""
    return _anom.threshold_sweep(anomaly_view(spark, data_dir))


def anomaly_sku_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SKUs behind each flagged anomaly and their shares of it."""
    billing = resource_billing(spark, data_dir)
    flagged = _anom.flagged_anomalies(_anom.detect_anomalies(_costs.daily_cost_by_service(billing)))
    return _quality.anomaly_sku_drilldown(flagged, billing)


def alert_run_replay(
    spark: SparkSession, data_dir: str, first: str = "2026-01-01", last: str = "2026-06-30", at: str = "08:00", zone: str = "America/Sao_Paulo"
) -> DataFrame:
    """What the alert run of each morning would have reported on the rows exported by then."""
    runs = _replay.daily_runs(_dt.date.fromisoformat(first), _dt.date.fromisoformat(last), _dt.time.fromisoformat(at), zone)
    return _replay.alert_run_replay(resource_billing(spark, data_dir), runs)


def cost_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a series' daily cost moved to a lastingly higher or lower level."""
    return _shifts.cost_level_shifts(resource_billing(spark, data_dir))


def anomaly_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowest combination of SKU, environment and cost centre behind each anomaly."""
    return _causes.anomaly_root_causes(resource_billing(spark, data_dir))


# -- alerts ------------------------------------------------------------------------

def alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flagged anomaly graded red or yellow with its colour code."""
    return _alerts.alert_severity(flagged_anomalies(spark, data_dir))


def alert_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six display values of each alert message."""
    return _alerts.alert_fields(flagged_anomalies(spark, data_dir))


def alert_payloads(spark: SparkSession, data_dir: str, sent_at: str = "2026-07-01T08:00:00Z") -> DataFrame:
    """One chat webhook JSON message per flagged anomaly."""
    return _alerts.alert_payloads(flagged_anomalies(spark, data_dir), F.to_timestamp(F.lit(sent_at)))


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status row for an alert run over the five latest anomalies."""
    return _alerts.alert_summary(latest_anomalies(spark, data_dir))


def new_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged anomalies not already posted."""
    sent = read_table(spark, data_dir, "sent_alerts")
    return _alerts.new_alerts(flagged_anomalies(spark, data_dir), sent)


def failed_alert_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery health of alert posts per channel."""
    return _deliv.failed_alert_deliveries(read_table(spark, data_dir, "sent_alerts"))


def undelivered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerted series-days never delivered to a channel."""
    return _deliv.undelivered_alerts(read_table(spark, data_dir, "sent_alerts"))


# -- budgets, chargeback and forecast ----------------------------------------------


def budget_burn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend so far on each day of each budget's month, and the month's cost at this pace."""
    return _budgets.budget_burn_daily(resource_billing(spark, data_dir), read_table(spark, data_dir, "budgets"))


def full_cost_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monthly bill by cost centre, with unallocated spend spread over the others."""
    return _charge.full_cost_chargeback(resource_billing(spark, data_dir))


def off_hours_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost per project and environment that arises at night and on weekends."""
    return _charge.off_hours_cost(resource_billing(spark, data_dir))


def net_cost_forecast(spark: SparkSession, data_dir: str, month: str = "2026-06") -> DataFrame:
    """Forecast and actual daily net cost of every project in ``month``."""
    return _forecast.net_cost_forecast(resource_billing(spark, data_dir), month)


def bill_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each project's bill rose or fell from one month to the next."""
    return _bills.bill_change_drivers(resource_billing(spark, data_dir))


def hourly_commitment_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly spend commitment that would have cost each account least."""
    return _commit.hourly_commitment_advice(resource_billing(spark, data_dir))


# -- incidents and redeliveries ------------------------------------------------------


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged days joined into incidents, with the first alert that reached anyone."""
    return _incidents.anomaly_incidents(anomaly_view(spark, data_dir), read_table(spark, data_dir, "sent_alerts"))


def redelivery_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whose daily costs each redelivered billing file restates, and by how much."""
    return _deliv.redelivery_restatements(parse_landing_lines(read_table(spark, data_dir, "landing_lines")))
