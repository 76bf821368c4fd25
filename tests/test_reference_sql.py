"""Each query against its reference SQL in DuckDB, on the sf0.01 tables and the odd tables."""

import pytest

from keyflow.plans import feeding, membership, monitoring, tables, wire
from keyflow.plans.sql import reference_sql

from compare import duckdb_rows, same_rows, spark_rows

QUERIES = {
    "feed_parcels": feeding.feed_parcels,
    "animal_status_updates": feeding.animal_status_updates,
    "feed_parcels_seeded": feeding.feed_parcels_seeded,
    "seed_fill_state": feeding.seed_fill_state_query,
    "upsert_animal_fill": feeding.upsert_animal_fill,
    "capped_running_fill": feeding.capped_running_fill,
    "zoo_allocation_summary": feeding.zoo_allocation_summary,
    "animal_feeding_summary": feeding.animal_feeding_summary,
    "accepted_after_rejection": feeding.accepted_after_rejection,
    "over_cap_after_cap_change": feeding.over_cap_after_cap_change,
    "zoo_headroom": feeding.zoo_headroom,
    "top_fed_animals": feeding.top_fed_animals,
    "fill_utilisation": feeding.fill_utilisation,
    "memberless_parcels": feeding.memberless_parcels,
    "parcels_fed_to_departed": feeding.parcels_fed_to_departed,
    "daily_zoo_intake": feeding.daily_zoo_intake,
    "resume_feeding_from_status": feeding.resume_feeding_from_status,
    "zoo_membership_history": membership.zoo_membership_history,
    "current_zoo_membership": membership.current_zoo_membership,
    "zoo_membership_as_of": membership.zoo_membership_as_of,
    "zoo_size_timeline": membership.zoo_size_timeline,
    "zoo_capacity_timeline": membership.zoo_capacity_timeline,
    "zoo_top_cap_timeline": membership.zoo_top_cap_timeline,
    "emptied_zoos": membership.emptied_zoos,
    "current_animals": tables.current_animals,
    "upsert_animal_table": tables.upsert_animal_table,
    "animal_table_by_zoo": tables.animal_table_by_zoo,
    "drop_unchanged_changes": tables.drop_unchanged_changes,
    "zoo_membership_deltas": tables.zoo_membership_deltas,
    "animal_versions": tables.animal_versions,
    "changelog_quality_report": tables.changelog_quality_report,
    "animal_moves": tables.animal_moves,
    "absent_key_tombstones": tables.absent_key_tombstones,
    "mismatched_key_records": tables.mismatched_key_records,
    "redelivered_rows": tables.redelivered_rows,
    "reused_food_ids": tables.reused_food_ids,
    "read_parcel_records": tables.read_parcel_records,
    "read_animal_records": tables.read_animal_records,
    "seeded_animal_fill": tables.seeded_animal_fill,
    "seed_state_validation": tables.seed_state_validation,
    "parcel_member_lookup": tables.parcel_member_lookup,
    "first_member_per_parcel": tables.first_member_per_parcel,
    "late_parcels": monitoring.late_parcels,
    "record_size_audit": wire.record_size_audit,
    "wire_schema_usage": wire.wire_schema_usage,
}

ON_ODD = ["parcels_fed_to_departed", "feed_parcels", "feed_parcels_seeded", "zoo_membership_history", "current_animals",
          "changelog_quality_report", "parcel_member_lookup", "first_member_per_parcel", "late_parcels",
          "upsert_animal_fill", "capped_running_fill", "absent_key_tombstones", "mismatched_key_records"]


def check(spark, data_dir, name):
    df = QUERIES[name](spark, data_dir)
    got = spark_rows(df)
    expected = duckdb_rows(data_dir, reference_sql()[name], df.columns)
    assert len(got) == len(expected)
    assert same_rows(got, expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", ON_ODD)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)
