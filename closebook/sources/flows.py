"""The ten source flows and their data contracts."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.text import pseudonym
from closebook.operators import documents
from closebook.operators.contracts import Contract, Field

# Allowed values for customer segment, product family and account type.
SEGMENTS = ("Grand compte", "PME", "Particulier", "Revendeur")
PRODUCT_FAMILIES = ("Électronique", "Mobilier", "Textile", "Alimentaire", "Cosmétique")
ACCOUNT_TYPES = ("charge", "produit")
# Allowed values for application event type and level.
EVENT_TYPES = (
    "login",
    "view_product",
    "add_to_cart",
    "purchase_attempt",
    "purchase_success",
    "error",
)
EVENT_LEVELS = ("info", "warning", "error")
# Formats of finance dates, and of legacy ERP dates and amounts.
ISO_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
LEGACY_DATE_PATTERN = r"(0[1-9]|[12]\d|3[01])/(0[1-9]|1[0-2])/\d{4}"
LEGACY_AMOUNT_PATTERN = r"-?\d+,\d{2}"


def to_json_record(*columns: Column | str) -> Column:
    """Serialize columns as one JSON object, with ISO dates, numeric amounts and explicit nulls."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


@dataclass(frozen=True, eq=False)
class Flow:
    """A source table with its data contract and ingestion settings.

    ``document`` names the column that holds the record as JSON text, for flows that aren't typed
    tables. ``personal`` lists the PII columns, which are pseudonymised before anything is stored.
    ``payload_keys`` maps column names to JSON keys where the two differ.
    """

    name: str
    table: str
    contract: Contract
    document: str | None = None
    personal: tuple[str, ...] = ()
    payload_keys: dict[str, str] = field(default_factory=dict)

    @property
    def raw_table(self) -> str:
        """The name of the flow's landing table."""
        return self.name.replace("/", "_")

    def pseudonymize(self, df: DataFrame, salt: str) -> DataFrame:
        """Replace the values of the PII columns with pseudonyms."""
        for column in self.personal:
            df = df.withColumn(column, pseudonym(column, salt))
        return df

    def conforms(self) -> Column:
        """Return a predicate that is true for rows that satisfy the contract."""
        return (
            documents.conforms(self.document, self.contract)
            if self.document
            else self.contract.conforms()
        )

    def reason(self) -> Column:
        """Return the rejection reason as 'field:rule', or null for an accepted row."""
        return (
            documents.reason(self.document, self.contract)
            if self.document
            else self.contract.reason()
        )

    def payload(self) -> Column:
        """Serialize an accepted row as one line of JSON."""
        if self.document:
            # Valid JSON has raw line breaks only between tokens, so replacing them with spaces is safe.
            return F.expr(rf"replace(replace({self.document}, '\n', ' '), '\r', ' ')")
        names = [contract_field.name for contract_field in self.contract.fields]
        return to_json_record(
            *(F.col(name).alias(self.payload_keys.get(name, name)) for name in names)
        )


def _id(name: str, required: bool = True) -> Field:
    return Field(name, "bigint", required=required, minimum=1)


def _text(name: str, required: bool = True) -> Field:
    return Field(name, required=required, min_length=1)


def _amount_field(name: str) -> Field:
    return Field(name, "decimal(12,2)", exclusive_minimum=0)


CUSTOMERS = Flow(
    "crm/dim_client",
    "crm_client",
    Contract(
        _id("client_id"),
        Field("code", pattern=r"CLI\d{5}"),
        _text("libelle"),
        Field("segment", enum=SEGMENTS),
        Field("siret", pattern=r"\d{14}"),
    ),
)
PRODUCTS = Flow(
    "crm/dim_produit",
    "crm_produit",
    Contract(
        _id("produit_id"),
        Field("code", pattern=r"PRD\d{4}"),
        _text("libelle"),
        Field("famille", enum=PRODUCT_FAMILIES),
    ),
)
SALES = Flow(
    "crm/fact_ventes_reel",
    "crm_vente",
    Contract(
        _id("vente_id"),
        Field("date_vente", "date"),
        _id("centre_cout_id"),
        _id("compte_id"),
        _id("produit_id"),
        _id("client_id"),
        _amount_field("montant_reel"),
        Field("quantite", "int", minimum=1),
    ),
    payload_keys={"date_vente": "date"},
)
EVENTS = Flow(
    "logs/app_events",
    "app_log",
    Contract(
        Field("timestamp"),
        Field("event_type", enum=EVENT_TYPES),
        Field("niveau", enum=EVENT_LEVELS),
        _id("client_id"),
        _text("session_id"),
        _text("user_agent"),
        _id("produit_id", required=False),
        _text("message", required=False),
    ),
    document="doc",
)
CENTRES = Flow(
    "finance/dim_centre_cout",
    "fin_centre",
    Contract(
        _id("centre_cout_id"),
        Field("code", pattern=r"CC\d{3}"),
        _text("libelle"),
        Field("responsable"),
        Field("centre_parent_id", "bigint", required=False, nullable=True),
    ),
    personal=("responsable",),
)
ACCOUNTS = Flow(
    "finance/dim_compte",
    "fin_compte",
    Contract(
        _id("compte_id"),
        Field("code_compte", pattern=r"\d{4}"),
        _text("libelle"),
        Field("nature", enum=ACCOUNT_TYPES),
    ),
)
VERSIONS = Flow(
    "finance/dim_version_budget",
    "fin_version",
    Contract(
        _id("version_id"),
        _text("libelle"),
        Field("date_validation", pattern=ISO_DATE_PATTERN),
    ),
)
BUDGET = Flow(
    "finance/fact_budget",
    "fin_budget",
    Contract(
        _id("budget_id"),
        Field("periode", pattern=ISO_DATE_PATTERN),
        _id("centre_cout_id"),
        _id("compte_id"),
        _id("version_id"),
        _amount_field("montant_budget"),
    ),
)
FORECAST = Flow(
    "finance/fact_forecast",
    "fin_forecast",
    Contract(
        _id("forecast_id"),
        Field("periode_cible", pattern=ISO_DATE_PATTERN),
        Field("date_revision", pattern=ISO_DATE_PATTERN),
        _id("centre_cout_id"),
        _id("compte_id"),
        _amount_field("montant_forecast"),
    ),
)
LEGACY_LINES = Flow(
    "erp_legacy/vente_ligne_brute",
    "erp_ligne",
    Contract(
        Field("cdsoc", pattern=r"\d{4}"),
        Field("numpce", pattern=r"V\d{6}"),
        Field("cdcli", pattern=r"\d{5}|CLI\d+"),
        _text("rscli"),
        Field("cdcc"),
        Field("cdcpt", pattern=r"\d{6}"),
        Field("dtpce", pattern=LEGACY_DATE_PATTERN),
        Field("qte", pattern=r"\d+"),
        Field("mtht", pattern=LEGACY_AMOUNT_PATTERN),
        Field("mttva", pattern=LEGACY_AMOUNT_PATTERN),
        Field("mtttc", pattern=LEGACY_AMOUNT_PATTERN),
        Field("flgano", enum=("0", "1", "")),
    ),
)
# Legacy customers have no value constraints, since an invalid row is still a customer. Rows only need to parse.
LEGACY_CUSTOMERS = Flow(
    "erp_legacy/client",
    "erp_client",
    Contract(
        *(Field(name, nullable=True) for name in ("cdcli", "rscli", "siret")),
        Field("revu", "boolean", nullable=True),
        Field("client_crm_id", "bigint", nullable=True),
    ),
)

FLOWS = (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    EVENTS,
    CENTRES,
    ACCOUNTS,
    VERSIONS,
    BUDGET,
    FORECAST,
    LEGACY_LINES,
)
