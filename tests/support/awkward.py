"""Small source tables covering edge cases.

All names, IDs and documents are synthetic, and many are deliberately malformed.
"""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.sources.tables import SCHEMAS

LARGE_INT = 2**62 + 1
SIRET = "00000000000001"


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every source table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return folder


def make_sale(
    sale_id,
    day="2025-07-10",
    centre=2,
    account=1,
    product=1,
    customer=1,
    amount="100",
    quantity=1,
) -> tuple:
    sale_date = day and date.fromisoformat(day)
    return (
        sale_id,
        sale_date,
        centre,
        account,
        product,
        customer,
        amount and Decimal(amount),
        quantity,
    )


def make_budget_line(
    line_id, period="2025-07-01", centre=2, account=1, version=1, amount="100"
) -> tuple:
    return line_id, period, centre, account, version, amount and Decimal(amount)


def make_forecast_line(
    line_id,
    target="2025-07-01",
    revision="2025-02-01",
    centre=2,
    account=1,
    amount="100",
) -> tuple:
    return line_id, target, revision, centre, account, amount and Decimal(amount)


def make_legacy_line(**overrides: str | None) -> tuple:
    defaults = {
        "cdsoc": "0001",
        "numpce": "V000001",
        "cdcli": "00001",
        "rscli": "Vélorix",
        "cdcc": "CC01",
        "cdcpt": "707000",
        "dtpce": "15/03/2024",
        "qte": "2",
        "mtht": "100,00",
        "mttva": "20,00",
        "mtttc": "120,00",
        "flgano": "0",
    }
    return tuple((defaults | overrides).values())


def event(without: str = "", **overrides: object) -> str:
    defaults = {
        "timestamp": "2025-03-30T02:30:00",
        "event_type": "login",
        "niveau": "info",
        "client_id": 7,
        "session_id": "s1",
        "user_agent": "Browser/1.0",
    }
    return json.dumps(
        {key: value for key, value in (defaults | overrides).items() if key != without}
    )


def column(name, col_type="text", upstream=None, statuses=None) -> dict:
    upstream_refs = upstream and [
        ref and dict(zip(("node_id", "col_name"), ref)) for ref in upstream
    ]
    tests = statuses and [{"kind": "unique", "status": status} for status in statuses]
    return {
        "col_name": name,
        "col_type": col_type,
        "upstream": upstream_refs,
        "tests": tests,
    }


def node(
    snapshot_ts: datetime, node_id: str, deps=None, cols=None, layer="raw", name=None
) -> tuple:
    system, default_name = node_id.split(".")
    return node_id, snapshot_ts, system, layer, name or default_name, None, deps, cols


def _sales() -> list[tuple]:
    linear_series = [
        make_sale(
            100 + month, f"2025-{month:02}-28", centre=3, amount=str(90 + 10 * month)
        )
        for month in range(1, 13)
    ]
    series_with_gaps = [
        make_sale(
            200 + month,
            f"2026-{month:02}-03",
            centre=4,
            product=2,
            customer=month,
            amount=f"{month**3 % 97 + 1}.35",
        )
        for month in (1, 2, 3, 5, 6, 8, 9, 10, 12)
    ]
    return [
        *linear_series,
        *series_with_gaps,
        *(
            make_sale(
                300 + customer, customer=customer, amount="3001.25", quantity=customer
            )
            for customer in (1, 2, 3, 99)
        ),
        make_sale(1, "2025-08-31", amount="12004"),
        make_sale(2, "2025-09-01", amount="7995"),
        make_sale(3, "2025-05-31", centre=5, account=2, product=77),
        make_sale(
            4,
            "2026-01-01",
            centre=6,
            account=3,
            amount="9999999999.99",
            quantity=2**31 - 1,
        ),
        make_sale(5, "2026-01-01", centre=7, amount="100"),
        make_sale(6, "2026-01-01", centre=11, account=9),
        make_sale(7, "2022-12-31", centre=404),
        make_sale(
            LARGE_INT,
            "2026-01-01",
            centre=LARGE_INT,
            account=LARGE_INT,
            product=LARGE_INT,
            customer=LARGE_INT,
            amount="0.01",
        ),
        make_sale(
            LARGE_INT + 1,
            "2026-01-01",
            centre=LARGE_INT + 1,
            product=LARGE_INT + 1,
            customer=LARGE_INT + 1,
        ),
        make_sale(-LARGE_INT),
        make_sale(0),
        make_sale(10, day=None),
        make_sale(11, centre=None),
        make_sale(12, account=None, amount=None),
        make_sale(13, centre=8, quantity=None),
        make_sale(14, customer=-1, product=None),
        # Allocation cases: a pool of 1 whose 0.0049999 share must round down, and a zero allocation base.
        make_sale(20, "2024-01-05", centre=0, amount="1"),
        make_sale(21, "2024-01-05", centre=2, amount="49999"),
        make_sale(22, "2024-01-05", centre=1, amount="9950001"),
        make_sale(23, "2024-02-05", centre=0, amount="-5"),
        make_sale(24, "2024-02-05", centre=2, amount="-7"),
        make_sale(25, "2024-02-05", centre=1, amount="7"),
    ]


def _budget() -> list[tuple]:
    periods = (
        "2025-07-15",
        "2025-02-30",
        "0000-01-01",
        "01/07/2025",
        "",
        None,
        " 2025-07-01",
        "2025-07-01\n",
        'a,"b"\r\n',
    )
    return [
        make_budget_line(1, amount="10000"),
        make_budget_line(1, amount="10000"),
        make_budget_line(2, version=2, amount="12000"),
        make_budget_line(2, version=3, amount="12001"),
        make_budget_line(3, version=4),
        make_budget_line(4, version=404),
        make_budget_line(5, "2025-08-01", amount="10000"),
        make_budget_line(6, "2025-09-01", amount="10000"),
        make_budget_line(7, "2025-05-01", centre=5, account=2, amount="0.03"),
        make_budget_line(8, "2026-01-01", centre=6, account=3, amount="0.01"),
        make_budget_line(9, "2026-01-01", centre=7, amount="50"),
        make_budget_line(10, "2024-03-01"),
        make_budget_line(11, "9999-12-01", centre=12, account=2),
        make_budget_line(97),
        make_budget_line(97 * 101, centre=1, account=2),
        make_budget_line(LARGE_INT, "2026-01-01", centre=LARGE_INT, account=LARGE_INT),
        make_budget_line(0),
        make_budget_line(None, version=None),
        make_budget_line(12, centre=None, amount="0"),
        make_budget_line(13, amount=None),
        *(make_budget_line(20 + index, period) for index, period in enumerate(periods)),
    ]


def _forecast() -> list[tuple]:
    return [
        make_forecast_line(1),
        make_forecast_line(1),
        make_forecast_line(1, amount="101"),
        make_forecast_line(9, revision="2024-12-31", amount="20000"),
        make_forecast_line(2, revision="2025-09-01", amount="12000"),
        make_forecast_line(3, "2025-08-01", "2025-03-01"),
        make_forecast_line(2, "2025-08-01", "2025-04-01", amount="7"),
        make_forecast_line(4, centre=1, account=2),
        make_forecast_line(5, "2025-07-15"),
        make_forecast_line(6, revision="2025-02-30"),
        make_forecast_line(7, target=None, revision=None),
        make_forecast_line(None, amount="-1"),
        make_forecast_line(8, centre=404, account=404),
    ]


def _customers() -> list[tuple]:
    names = {
        4: "Dorval Sabrix",
        5: "Trœux ﬁls\tEURL",
        6: "Noël  et  Fils",
        7: "Ατλας",
        8: "Ateliers Quorvane de Plimoux",
        9: "Brumaire",
        10: "Ateliers Zintrac de Volubrine",
        11: "Comptoir "
        + " ".join(f"mot{letter}{letter}x" for letter in "abcdefghijklmnopqrst"),
        12: "𝐀lpha™ ½ 🔒",
    }
    return [
        (1, "CLI00001", "Vélorix S.A.S.", "PME", SIRET),
        (2, "CLI00002", "Vélorix S.A.S.", "Grand compte", SIRET),
        (3, "CLI00003", "Brumaire", None, "00000000000003"),
        *(
            (key, f"CLI{key:05}", name, "Revendeur", f"{key:014}")
            for key, name in names.items()
        ),
        (13, "CLI00013\n", "", "pme", ""),
        (14, None, "", "PME ", None),
        (0, "CLI0001٢", None, "PME", "1"),
        (20_000, "cli20000", "Kalumet", "PME", "00000000000003"),
    ]


def _legacy_customers() -> list[tuple]:
    return [
        ("00001", "VELORIX", SIRET, True, 1),
        ("00002", "Brumaire SA", "", True, 9),
        ("00003", "Brumiaire", "unknown", True, None),
        ("00004", "Ateliers Mox", None, True, None),
        ("00005", "Plimoux de Quorvane Ateliers", "", True, 8),
        (
            "00006",
            "Comptoir "
            + " ".join(f"mot{letter}{letter}x" for letter in "abcdefghijkmnopqrst"),
            "",
            False,
            None,
        ),
        ("00007", "Inconnue", "", None, None),
        ("00008", "Inconnue", "", True, 4),
        ("00009", "Volubrine", "", False, None),
        ("00010", None, "00000000000003", False, None),
        ("CLI9", "Ατλας", None, False, None),
        ("CLI10", None, None, False, None),
        ("CLI11", None, "", False, None),
        ("CLI12", "", "unknown", False, None),
    ]


def _legacy_lines() -> list[tuple]:
    centres = ("", "  ", " CC1 ", "CC02\t", " 03\n", "02", "cc01", None)
    dates = (
        "31/02/2024",
        "29/02/2024",
        "00/00/0000",
        "01/01/0000",
        "1/3/2024",
        "15/03/2024 ",
        "15/03/24",
        "",
        None,
    )
    amounts = (
        "-0,05",
        "-0,00",
        "12.5",
        "12",
        "1,234",
        "1 000,00",
        "9" * 16 + ",99",
        "9" * 17 + ",00",
        "1,00\n",
        "",
        None,
    )
    return [
        make_legacy_line(),
        make_legacy_line(),
        *(
            make_legacy_line(numpce=f"V1000{index:02}", cdcc=code, cdcli="00002")
            for index, code in enumerate(centres)
        ),
        *(
            make_legacy_line(numpce=f"V2000{index:02}", dtpce=day, cdcli="00003")
            for index, day in enumerate(dates)
        ),
        *(
            make_legacy_line(cdsoc="0002", mtht=amount, cdcli="00007", flgano="")
            for amount in amounts
        ),
        make_legacy_line(
            cdcli="CLI404", flgano="1", rscli='Tissages "Œil"; dit \\ l\'ancien\r\n'
        ),
        make_legacy_line(cdcli="00004", rscli='"', mtht="-250,10", cdcc="CC3"),
        make_legacy_line(rscli='""', cdcc='"', cdcpt=" ", qte='"\0;'),
        make_legacy_line(cdsoc="#1", rscli="", numpce=None, flgano="1", cdcpt=None),
        ("", *[None] * 11),
    ]


def _events() -> list[tuple]:
    valid_doc = event()
    timestamps = (
        "2025-02-30T10:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01 10:00:00",
        "2025-01-01T10:00:00.1234567",
        "",
    )
    documents = [
        valid_doc,
        valid_doc,
        valid_doc.replace(", ", ",\r\n\t").replace("login", "\\u006cogin"),
        valid_doc.replace('"niveau"', '"\\u006eiveau"'),
        json.dumps(
            dict(reversed(json.loads(valid_doc).items())), separators=(",", ":")
        ),
        event(
            timestamp="2025-01-01T10:00:00.5",
            event_type="error",
            niveau="error",
            message='Jeton "périmé" 🔒\n' * 900,
        ),
        event(timestamp="0000-01-01T00:00:00"),
        *(event(timestamp=timestamp) for timestamp in timestamps),
        *(
            event(client_id=value)
            for value in (
                12.0,
                100.0,
                1.5,
                "1",
                True,
                None,
                0,
                -3.0,
                LARGE_INT,
                2**64,
                1e30,
                [1],
                {},
            )
        ),
        *(event(without=key) for key in ("timestamp", "event_type", "user_agent")),
        event(produit_id=3, message=""),
        event(produit_id=None, message=None, session_id=""),
        event(event_type="error"),
        event(event_type="Login", niveau=3, timestamp=1750000000),
        event(Niveau="info", contexte={"client_id": 0}),
        valid_doc[:-1] + ', "client_id": "x", "": 1}',
        '{"client_id": "x", "event_type": "error", ' + valid_doc[1:],
        '{"extra": {"a": {"b": 1, "b": 2}}, "produit_id": {"a": [{"b": 1, "b": 2}], "niveau": 1}, '
        + valid_doc[1:],
        *(
            valid_doc + suffix
            for suffix in (" x", "}", "]", valid_doc, "," + valid_doc, ', {"a": 1}]')
        ),
        *(
            valid_doc.replace(*replacement)
            for replacement in (
                ("}", ",}"),
                ('"', "'"),
                ("7", "07"),
                ("7", "NaN"),
                ("s1", "s\t1"),
                ("s1", "\\x"),
            )
        ),
        *(valid_doc[:40], f"[{valid_doc}]", "{}", "null", "12", '"text"', "", " "),
    ]
    return list(enumerate(documents, start=-1))


def _catalog() -> list[tuple]:
    first_ts = datetime(2026, 3, 29, 2, 30)
    second_ts = datetime(2026, 4, 1, 0, 0, 0, 500)
    latest_ts = datetime(2026, 5, 1)
    lineage_chain = [
        node(
            latest_ts,
            f"deep.n{depth}",
            [f"deep.n{depth - 1}"],
            [column("c", upstream=[(f"deep.n{depth - 1}", "c")])],
            "mart",
        )
        for depth in range(1, 12)
    ]
    return [
        node(
            first_ts,
            "crm.Clients",
            cols=[
                column("id", "int"),
                column("email", None),
                column("id", "text"),
                column("Old"),
            ],
        ),
        node(first_ts, "crm.gone", cols=[column("EMAIL"), column(None)]),
        node(first_ts, "crm.order", cols=[column("email")]),
        node(
            second_ts,
            "crm.Clients",
            cols=[column("email"), column("id", "int"), column("old", None), None],
        ),
        node(second_ts, "crm.order"),
        node(
            latest_ts,
            "crm.Clients",
            [],
            [
                column("id", statuses=["pass", "success"]),
                column("Email", statuses=[None, "pass"]),
            ],
        ),
        node(
            latest_ts,
            "crm.order",
            cols=[
                column(name)
                for name in (
                    "Client_id",
                    "Client_id",
                    "order_id",
                    "site_id",
                    "id",
                    "x_ID",
                )
            ],
        ),
        node(
            latest_ts,
            "crm.site",
            cols=[
                column("ID", statuses=["warn"]),
                column("ID", statuses=["error", "PASS"]),
            ],
        ),
        node(
            latest_ts,
            "crm.sites",
            cols=[
                column("id"),
                column("email_valide"),
                column("EMAİL"),
                column("email\n"),
            ],
        ),
        node(
            latest_ts,
            "crm.zz",
            cols=[column("id"), column("email"), None],
            name="clients",
        ),
        node(
            latest_ts,
            "erp.order",
            [None, "erp.order"],
            [column("client_id", upstream=[("erp.order", "client_id")])],
        ),
        node(
            latest_ts,
            "loop.a",
            ["loop.b", "loop.b"],
            [column("x", upstream=[("loop.b", "x")])],
            "staging",
        ),
        node(
            latest_ts,
            "loop.b",
            ["loop.a", "crm.gone"],
            [column("x", upstream=[("loop.a", "x"), None, ("loop.a", None)])],
        ),
        node(
            latest_ts,
            "deep.n0",
            ["crm.Clients", "loop.a"],
            [
                column(
                    "c",
                    upstream=[
                        ("crm.zz", "email"),
                        ("crm.Clients", "Email"),
                        ("crm.Clients", "Email"),
                    ],
                ),
                column(
                    "c",
                    upstream=[("crm.gone", "EMAIL"), ("loop.a", "x"), ("deep.n3", "c")],
                ),
                column("c"),
                column("contact", upstream=[("crm.gone", "EMAIL")]),
                column(None, upstream=[("crm.zz", "email")], statuses=["fail"]),
            ],
            "staging",
        ),
        *lineage_chain,
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "crm_vente": _sales(),
        "crm_client": _customers(),
        "crm_produit": [
            (1, "PRD0001", "Lampe", "Électronique"),
            (2, "PRD2", " ", None),
            (-1, "PRD0003", "", "Electronique"),
        ],
        "app_log": _events(),
        "fin_centre": [
            (1, "CC001", "Siège", "Zoé Martin", None),
            (2, "CC002", "Ventes", "Zoé Martin", 1),
            (3, "CC003", "Ventes", "", 2),
            (4, "CC4", "Marketing", " Léo ", 3),
            (5, "CC005", None, None, 404),
            (6, "CC006", "Non affecté", "Ana", 6),
            (7, "CC007", "Production", "Ana", 8),
            (8, "CC008", "", "Ana", 9),
            (9, "CC009", "Boucle", "Ana", 7),
            (11, "CC011", "Queue", "Ana", 12),
            (12, "CC012", "Queue", None, 9),
            (-2, None, "Négatif", "Ana", 1),
            (LARGE_INT, "CC999", "Lointain", "Ana", 4),
        ],
        "fin_compte": [
            (1, "70", "Ventes produits", "produit"),
            (2, "6100", "Loyers", "charge"),
            (3, "7010", None, None),
            (4, "7020", "Ventes produits", "produit"),
            (5, "7030", "Ventes produits", "produit"),
            (9, "7090", "Divers", "Produit"),
        ],
        "fin_version": [
            (1, "Initial", "2024-12-01"),
            (2, "Revu", "2024-11-01"),
            (3, "Bis", "2024-12-01"),
            (4, "", "2025-02-30"),
        ],
        "fin_budget": _budget(),
        "fin_forecast": _forecast(),
        "erp_client": _legacy_customers(),
        "erp_ligne": _legacy_lines(),
        "catalog_node": _catalog(),
    }
