"""Each job against its equivalent SQL run in DuckDB over the same tables."""

import pytest

from percurso import jobs
from percurso.plans import analytics_sql, approx_sql, gold_sql, matching_sql, quality_sql, silver_sql, travellers_sql
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck

CASES = {
    "silver_trips": silver_sql.SILVER_TRIPS_SQL,
    "silver_trips_thousands": silver_sql.SILVER_TRIPS_THOUSANDS_SQL,
    "silver_payments": silver_sql.SILVER_PAYMENTS_SQL,
    "silver_legs": silver_sql.SILVER_LEGS_SQL,
    "silver_tickets": silver_sql.SILVER_TICKETS_SQL,
    "silver_refresh": silver_sql.SILVER_REFRESH_SQL,
    "gold_refresh": gold_sql.GOLD_REFRESH_SQL,
    "gold_top5_agencies": gold_sql.GOLD_TOP5_AGENCIES_SQL,
    "gold_top3_destinations": gold_sql.GOLD_TOP3_DESTINATIONS_SQL,
    "gold_longest_trip": gold_sql.GOLD_LONGEST_TRIP_SQL,
    "gold_top_payment_type": gold_sql.GOLD_TOP_PAYMENT_TYPE_SQL,
    "gold_top_transport_mode": gold_sql.GOLD_TOP_TRANSPORT_MODE_SQL,
    "gold_top_destination_state": gold_sql.GOLD_TOP_DESTINATION_STATE_SQL,
    "gold_top_spending_agency": gold_sql.GOLD_TOP_SPENDING_AGENCY_SQL,
    "gold_top5_agencies_folded": gold_sql.GOLD_TOP5_AGENCIES_FOLDED_SQL,
    "agency_cost_ranking": gold_sql.AGENCY_COST_RANKING_SQL,
    "destination_cost_ranking": gold_sql.DESTINATION_COST_RANKING_SQL,
    "transport_mode_counts": gold_sql.TRANSPORT_MODE_COUNTS_SQL,
    "destination_state_counts": gold_sql.DESTINATION_STATE_COUNTS_SQL,
    "payment_type_means": gold_sql.PAYMENT_TYPE_MEANS_SQL,
    "agency_paid_ranking": gold_sql.AGENCY_PAID_RANKING_SQL,
    "trip_payment_reconciliation": gold_sql.TRIP_PAYMENT_RECONCILIATION_SQL,
    "agency_refund_share": gold_sql.AGENCY_REFUND_SHARE_SQL,
    "payment_coverage": gold_sql.PAYMENT_COVERAGE_SQL,
    "trip_leg_join": analytics_sql.TRIP_LEG_JOIN_SQL,
    "monthly_agency_cost": analytics_sql.MONTHLY_AGENCY_COST_SQL,
    "leg_key_skew_profile": analytics_sql.LEG_KEY_SKEW_PROFILE_SQL,
    "trip_key_collisions": analytics_sql.TRIP_KEY_COLLISIONS_SQL,
    "reloaded_rows_report": analytics_sql.RELOADED_ROWS_REPORT_SQL,
    "ignored_trip_corrections": analytics_sql.IGNORED_TRIP_CORRECTIONS_SQL,
    "raw_load_audit": analytics_sql.RAW_LOAD_AUDIT_SQL,
    "remove_reloaded_rows": travellers_sql.REMOVE_RELOADED_ROWS_SQL,
    "trip_version_history": travellers_sql.TRIP_VERSION_HISTORY_SQL,
    "overlapping_trips": travellers_sql.OVERLAPPING_TRIPS_SQL,
    "continuous_absences": travellers_sql.CONTINUOUS_ABSENCES_SQL,
    "ticket_price_by_advance": travellers_sql.TICKET_PRICE_BY_ADVANCE_SQL,
    "ticket_price_index": travellers_sql.TICKET_PRICE_INDEX_SQL,
    "destination_cost_shares": travellers_sql.DESTINATION_COST_SHARES_SQL,
    "agency_name_matching": matching_sql.NAME_MATCHES_SQL,
    "approx_top_destinations": approx_sql.TOP_DESTINATIONS_SQL,
}

ORDERED = {"gold_top5_agencies", "gold_top3_destinations", "gold_top5_agencies_folded", "leg_key_skew_profile"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_equivalent_sql(spark, name, sf):
    root = data_dir(sf)
    df = getattr(jobs, name)(spark, root)
    if name in ORDERED:
        measure = df.columns[1]
        df = df.orderBy(df[measure].desc(), df[df.columns[0]].asc_nulls_last())
    assert_same_rows(df, duck(root), CASES[name], ordered=name in ORDERED)


QUALITY_CASES = {
    "check_trip_primary_key": quality_sql.CHECK_TRIP_PRIMARY_KEY_SQL,
    "check_not_null": quality_sql.CHECK_NOT_NULL_SQL,
    "check_nonnegative": quality_sql.CHECK_NONNEGATIVE_SQL,
    "check_orphans": quality_sql.CHECK_ORPHANS_SQL,
    "check_leg_sequence_unique": quality_sql.CHECK_LEG_SEQUENCE_UNIQUE_SQL,
    "check_declared_types": quality_sql.CHECK_DECLARED_TYPES_SQL,
    "quality_report": quality_sql.QUALITY_REPORT_SQL,
    "quarantine_bad_rows": quality_sql.QUARANTINE_BAD_ROWS_SQL,
    "declared_write_gate": quality_sql.DECLARED_WRITE_GATE_SQL,
    "surrogate_ids": quality_sql.SURROGATE_IDS_SQL,
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUALITY_CASES))
def test_quality_job_matches_equivalent_sql(spark, name, sf):
    root = data_dir(sf)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, duck(root), QUALITY_CASES[name])
