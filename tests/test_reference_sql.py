"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import importlib

import pytest

from tests.helpers import assert_matches_sql, data_dir, duck

QUERIES = {
    "vitrina.plans.customers": [
        "match_by_phone", "attach_profiles", "audit_access", "canonical_phone_collisions", "register_customers",
        "clean_signups", "clean_login_records", "clean_status_changes", "classify_logins", "clean_product_feed",
        "lockout_summary_by_phone",
    ],
    "vitrina.plans.carts": ["cart_lines", "cart_value_preview", "clear_carts", "checkout", "run_checkout"],
    "vitrina.plans.serving": [
        "serve_catalog_pages", "serve_facet_options", "serve_product_details", "serve_search", "serve_order_details",
        "serve_admin_order_details", "serve_owned_order_details", "owned_order_documents", "serve_user_profiles",
        "serve_cart_views", "serve_order_histories", "serve_orders_page", "serve_admin_order_list",
    ],
    "vitrina.plans.jobs": [
        "export_order_documents", "refresh_featured_slots", "apply_status_changes", "apply_order_status_log",
        "register_signups", "insert_products", "replace_products", "import_product_feed", "load_shop_tables",
        "write_tables", "dangling_product_references", "slot_assignment_log",
    ],
    "vitrina.plans.sales": ["monthly_sales", "low_stock_demand", "related_products", "customer_visits"],
    "vitrina.plans.upkeep": ["merge_duplicate_accounts", "unify_facet_spellings"],
    "vitrina.streaming.logins": ["login_lockout_stream"],
    "vitrina.streaming.signups": ["signup_stream"],
    "vitrina.streaming.orders": ["order_status_stream"],
}
CASES = [(m, n) for m, names in QUERIES.items() for n in names]
_CONS = {}


def _con(scale):
    if scale not in _CONS:
        _CONS[scale] = duck(data_dir(scale))
    return _CONS[scale]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, module, name, scale):
    m = importlib.import_module(module)
    df = getattr(m, name)(spark, data_dir(scale))
    assert_matches_sql(df, _con(scale), getattr(m, f"{name.upper()}_SQL"))
