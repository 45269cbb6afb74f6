"""Tests that physical plans have the properties they need to scale."""

import re
from unittest import mock

import pytest

from blotter.functions.geo import CITY_CENTRE
from blotter.operators.joins import BROADCAST_LIMIT_SETTING, fits_broadcast
from blotter.plans import (
    code_audit,
    density,
    enrichment,
    feed,
    listings,
    profile,
    stations,
    trends,
)
from blotter.session import scoped_settings
from blotter.sources.tables import read_tables
from tests.support import get_physical_plan, get_shuffle_sizes


def extract_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"- Exchange hashpartitioning\((.*)\), ", plan)
    ]


def test_density_prunes_columns_and_shuffles_only_aggregates(spark, sample_dir):
    tables = read_tables(spark, sample_dir, "incidents", "offence_codes")
    plan = get_physical_plan(density.compute_index_density(*tables, CITY_CENTRE))
    assert "ReadSchema: struct<iucr:string,latitude:double,longitude:double>" in plan
    assert "EqualTo(is_index,true)" in plan
    assert "BroadcastHashJoin" in plan and "partial_sum(weight" in plan
    assert sorted(extract_shuffle_keys(plan)) == [["code"], ["ring_km"]]


@pytest.mark.parametrize(
    "job",
    [
        code_audit.code_edition_impact,
        density.distance_band_density,
        density.radial_density_by_type,
        enrichment.code_district_matrix,
        profile.dataset_profile,
        profile.description_word_counts,
        stations.nearest_station,
        stations.station_radial_density,
    ],
)
def test_plan_has_no_cross_join_or_python_udf(spark, sample_dir, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|InPandas",
        get_physical_plan(job(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job, splitter",
    [
        (trends.weekday_hour_counts, "split(array_join("),
        (code_audit.code_edition_impact, "split(array_join("),
        (profile.description_word_counts, "regexp_extract_all("),
    ],
)
def test_text_is_split_only_once(spark, sample_dir, job, splitter):
    plan = job(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(splitter) == 1


@pytest.mark.parametrize(
    "job",
    [profile.column_profile, profile.key_skew_report, trends.top_blocks_per_district],
)
def test_incidents_are_scanned_only_once(spark, sample_dir, job):
    assert get_physical_plan(job(spark, sample_dir)).count("FileScan") == 1


def test_earliest_incidents_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(listings.earliest_incidents(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [feed.intersect_incident_sources, feed.subtract_known_records]
)
def test_set_operations_prefilter_stored_rows_and_shuffle_full_records_once(
    spark, sample_dir, job
):
    stored_count, update_count = (
        df.count()
        for df in read_tables(spark, sample_dir, "incidents", "incident_updates")
    )
    shuffles = get_shuffle_sizes(job(spark, sample_dir))
    (full_record_count,) = [
        num_rows for num_columns, num_rows in shuffles if num_columns > 2 and num_rows
    ]
    assert full_record_count < update_count + stored_count / 10


@pytest.mark.parametrize("shrunk", [False, True])
def test_fits_broadcast_rejects_large_unfiltered_lookup_without_scanning(
    spark, sample_dir, shrunk
):
    (incidents_df,) = read_tables(spark, sample_dir, "incidents")
    lookup_df = (
        incidents_df.where("id = '1'") if shrunk else incidents_df.drop("description")
    )
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        with mock.patch.object(lookup_df, "agg", wraps=lookup_df.agg) as agg_spy:
            assert fits_broadcast(lookup_df) == shrunk == agg_spy.called
