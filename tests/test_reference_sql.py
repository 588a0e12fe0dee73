"""Every query with reference SQL returns the same bag of rows as DuckDB does."""

from __future__ import annotations

import pytest

from pricehouse.plans import comparisons, prices, products, profiles, reports, stores
from pricehouse.plans.reference_sql import BY_QUERY

from .compare import assert_same, duck

QUERIES = {
    "price_history": comparisons.price_history,
    "price_change_by_chain": comparisons.price_change_by_chain,
    "cheapest_nearby_store": comparisons.cheapest_nearby_store,
    "store_average_price": reports.store_average_price,
    "store_average_from_raw": reports.store_average_from_raw,
    "chain_average_price": reports.chain_average_price,
    "brand_average_price": reports.brand_average_price,
    "province_average_price": reports.province_average_price,
    "weekly_store_coverage": reports.weekly_store_coverage,
    "product_price_spread_by_week": reports.product_price_spread_by_week,
    "week_over_week_price_change": reports.week_over_week_price_change,
    "unknown_product_codes": reports.unknown_product_codes,
    "next_price_id": prices.next_price_id,
    "last_price_id_literal": prices.last_price_id_literal,
    "reject_summary_by_file": reports.reject_summary_by_file,
    "brand_table": products.brand_dimension,
    "product_crosswalk": products.product_crosswalk,
    "clean_product_rows": products.clean_product_rows,
    "product_error_rows": products.product_error_rows,
    "normalise_pack_sizes": products.normalise_pack_sizes,
    "derive_ean": products.derive_ean,
    "crosswalk_audit": products.crosswalk_audit,
    "store_banner_table": stores.store_banner_table,
    "store_type_table": stores.store_type_table,
    "province_table": stores.province_table,
    "locality_table": stores.locality_table,
    "store_chains": stores.store_chains,
    "combine_weeks": prices.combine_weeks,
    "repair_price_keys": prices.repair_price_keys,
    "number_price_rows": prices.number_price_rows,
    "rows_with_null_keys": profiles.rows_with_null_keys,
    "drop_rows_missing_both_keys": profiles.drop_rows_missing_both_keys,
    "bad_length_product_codes": profiles.bad_length_product_codes,
    "first_price_rows": profiles.first_price_rows,
    "distinct_store_ids": profiles.distinct_store_ids,
    "distinct_value_counts": profiles.distinct_value_counts,
    "null_percentage_by_week": profiles.null_percentage_by_week,
    "price_mode_by_week": profiles.price_mode_by_week,
    "describe_prices_by_week": profiles.describe_prices_by_week,
    "float_like_code_counts": profiles.float_like_code_counts,
    "quarantine_missing_keys": profiles.quarantine_missing_keys,
    "impute_price_week_mode": profiles.impute_price_week_mode,
    "impute_price_by_product": profiles.impute_price_by_product,
    "multi_token_store_ids": profiles.multi_token_store_ids,
    "file_week_and_format": profiles.file_week_and_format,
    "price_rows_per_store": reports.price_rows_per_store,
    "table_shape_by_file": profiles.table_shape_by_file,
    "sheet_weeks": profiles.sheet_weeks,
    "late_file_report": profiles.late_file_report,
    "describe_text_columns": profiles.describe_text_columns,
    "column_profile": profiles.column_profile,
    "product_identity_groups": products.product_identity_groups,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf_dir, name):
    con = duck(sf_dir)
    df = QUERIES[name](spark, sf_dir)
    assert_same(df, con, BY_QUERY[name])
