"""Tests comparing reports on small tables with hand-calculated results. All data is synthetic."""

import math
from datetime import date
from decimal import Decimal

import pytest

from closebook.plans.controlling.revenue import price_volume_mix
from closebook.plans.ingestion.checks import reject_reasons
from closebook.plans.migration.lines import unmatched_revenue
from closebook.plans.monitoring.drift import drift_by_centre_report
from closebook.plans.monitoring.funnel import purchase_funnel
from closebook.plans.monitoring.quality import double_entered_sales
from tests.support.awkward import (
    SIRET,
    event,
    make_legacy_line,
    make_sale,
    write_tables,
)
from tests.support.datasets import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda report, **tables: report(spark, str(write_tables(tmp_path, tables)))


def test_price_volume_mix_reconciles_with_new_and_discontinued_families(run):
    product_families = {
        1: "Mobilier",
        2: "Mobilier",
        3: "Textile",
        4: "Alimentaire",
        5: "Mobilier",
    }
    # (date, product ID, amount, quantity): product 1's unit price rises from 10 to 12, and the mix shifts to product 2, priced at 100.
    sales = [
        ("2025-03-05", 1, "100", 10),
        ("2025-03-06", 2, "200", 2),
        ("2025-03-07", 3, "5000", 1),
    ]
    sales += [
        ("2026-03-05", 1, "120", 10),
        ("2026-03-06", 2, "500", 5),
        ("2026-03-07", 4, "700", 7),
    ]
    sales += [("2026-03-08", 5, "30", 1), ("2025-12-01", 1, "999", 1)]
    result_df = run(
        price_volume_mix,
        crm_produit=[
            (product_id, "PRD0001", "Objet", family)
            for product_id, family in product_families.items()
        ],
        crm_vente=[
            make_sale(
                1, sale_date, product=product_id, amount=amount, quantity=quantity
            )
            for sale_date, product_id, amount, quantity in sales
        ],
    )
    march = date(2026, 3, 1)
    assert_same_rows(
        result_df,
        [
            (march, "Mobilier", 300, 650, 30, 0, 20, 3 * 25, 225),
            (march, "Textile", 5000, 0, 0, -5000, 0, 0, 0),
            (march, "Alimentaire", 0, 700, 700, 0, 0, 0, 0),
        ],
    )


def test_unmatched_revenue_counts_only_valid_lines_with_unmatched_customer_codes(run):
    legacy_lines = [
        make_legacy_line(),
        make_legacy_line(cdcli="00002"),
        make_legacy_line(cdcli="00002", mtht="-0,50", dtpce="01/04/2024"),
    ]
    legacy_lines += [
        make_legacy_line(cdcli="00002", cdcc="CC99"),
        make_legacy_line(cdcli="00002", qte="x"),
        make_legacy_line(cdcli="00003"),
    ]
    result_df = run(
        unmatched_revenue,
        erp_ligne=legacy_lines,
        erp_client=[
            ("00001", "Autre", SIRET, False, None),
            ("00002", "Quimbax", None, False, None),
        ],
        crm_client=[(1, "CLI00001", "Vélorix", "PME", SIRET)],
    )
    erp_customer_row = ("00002", True, "Quimbax", 2, Decimal("99.50"), date(2024, 4, 1))
    assert_same_rows(
        result_df, [erp_customer_row, ("00003", False, None, 1, 100, date(2024, 3, 15))]
    )


def test_triplicate_sale_overstates_actuals_by_twice_its_amount(run):
    sales = [
        make_sale(4),
        make_sale(9),
        make_sale(6),
        make_sale(7, quantity=2),
        make_sale(10, amount="-5"),
        make_sale(11, amount="-5"),
    ]
    assert_same_rows(
        run(double_entered_sales, crm_vente=sales), [(*make_sale(4)[1:], 3, 4, 9, 200)]
    )


def test_rejects_are_counted_by_first_failed_rule(run):
    sales = [
        make_sale(1),
        make_sale(2, quantity=0),
        make_sale(3, quantity=0),
        make_sale(4, centre=None, quantity=0),
    ]
    flow = "crm/fact_ventes_reel"
    expected = [
        (flow, "quantite:minimum", 2, 0.5),
        (flow, "centre_cout_id:type", 1, 0.25),
    ]
    assert_same_rows(run(reject_reasons, crm_vente=sales), expected)


def test_drift_by_centre_flags_only_columns_with_distribution_shift(run):
    baseline_sales = [
        make_sale(sale_id, "2025-01-01", amount=str(90 + sale_id % 2 * 20))
        for sale_id in range(1, 21)
    ]
    current_sales = [
        make_sale(sale_id, "2026-01-01", amount=str(140 + sale_id % 2 * 20), account=2)
        for sale_id in range(21, 41)
    ]
    result_df = run(drift_by_centre_report, crm_vente=baseline_sales + current_sales)
    assert_same_rows(
        result_df.select("column_name", "statistic", "distance", "drifted"),
        [
            ("montant_reel", 1, 50 / 10, True),
            ("quantite", 0, 0, False),
            ("compte_id", 40, math.log(2) ** 0.5, True),
        ],
    )


def test_purchase_funnel_counts_only_steps_completed_in_order(run):
    event_types = {
        "v": "view_product",
        "c": "add_to_cart",
        "a": "purchase_attempt",
        "s": "purchase_success",
        "e": "error",
    }
    # Each session lists its events as <event code><minute>, e.g. "v1" is view_product at minute 1.
    sessions = [
        "v1 c1 a1 s1",
        "c1 v2 a3 s4",
        "v1 c2 s3 a4 e5",
        "a1 v2 c3 c6 a4 a9 s5 v7",
        "c1 a2 s3",
    ]
    payloads = [
        event(
            session_id=session,
            event_type=event_types[event_code],
            timestamp=f"2025-03-30T02:0{minute}:00",
        )
        for session in sessions
        for event_code, minute in session.split()
    ]
    payloads += [
        event(session_id=sessions[4], client_id=8, timestamp="2025-02-28T23:59:59"),
        event(timestamp="hier"),
    ]
    result_df = run(
        purchase_funnel,
        app_log=list(enumerate(payloads * 2)),
        crm_client=[(7, None, None, "PME", None)],
    )
    expected = [
        (date(2025, 3, 1), "PME", 4, 4, 3, 3, 2, 1),
        (date(2025, 2, 1), "Inconnu", 1, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(result_df, expected)
