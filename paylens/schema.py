"""Column bindings, table schemas and the fixed labels the jobs rely on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class PaymentColumns:
    """Names of the roles a payments table plays.

    The defaults are the snake-case names of the public Open Payments
    "General Payments" extract; pass another instance to run the same jobs over
    any (entity, counterparty, category, amount, period) table.
    """

    id: str = "covered_recipient_profile_id"
    recipient_type: str = "covered_recipient_type"
    state: str = "recipient_state"
    specialty_raw: str = "covered_recipient_specialty_1"
    payer: str = "applicable_manufacturer_or_applicable_gpo_making_payment_name"
    amount: str = "total_amount_of_payment_usdollars"
    nature: str = "nature_of_payment_or_transfer_of_value"
    year: str = "program_year"
    date: str = "date_of_payment"
    specialty: str = "specialty"

    def raw_columns(self) -> list[str]:
        """The nine raw text columns, in file order."""
        return [self.id, self.recipient_type, self.state, self.specialty_raw, self.payer,
                self.amount, self.nature, self.year, self.date]

    def script_columns(self) -> list[str]:
        """The eight columns the scripted refresh keeps (no payment date)."""
        return self.raw_columns()[:-1]


CMS = PaymentColumns()

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CMS.raw_columns()])

# Amounts are money: decimal keeps sums exact and independent of partition order.
AMOUNT_TYPE = T.DecimalType(18, 2)
TOTAL_TYPE = T.DecimalType(28, 2)

# Label of the speaker-fee nature, which must match the source data exactly.
SPEAKER_LABEL = (
    "Compensation for services other than consulting, including serving as faculty or as a "
    "speaker at a venue other than a continuing education program"
)

# Profile share columns and the exact nature label each one measures.
SHARE_NATURES = [
    ("share_food", "Food and Beverage"),
    ("share_travel", "Travel and Lodging"),
    ("share_consulting", "Consulting Fee"),
    ("share_speaker", SPEAKER_LABEL),
    ("share_education", "Education"),
]

# The eleven numeric profile features, in model order.
NUMERIC_FEATURES = [
    "n_payments", "total_amount", "mean_amount", "median_amount", "n_manufacturers", "n_natures",
    "share_food", "share_travel", "share_consulting", "share_speaker", "share_education",
]

# Heavy-tailed profile features that are log1p-compressed before clustering.
SKEWED_FEATURES = ["n_payments", "total_amount", "mean_amount", "median_amount",
                   "n_manufacturers", "n_natures"]

LABEL = "retenu"

FEATURES_SCHEMA = T.StructType([
    T.StructField(CMS.id, T.StringType()),
    T.StructField("n_payments", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("mean_amount", T.DoubleType()),
    T.StructField("median_amount", T.DoubleType()),
    T.StructField("n_manufacturers", T.LongType()),
    T.StructField("n_natures", T.LongType()),
    T.StructField("specialty", T.StringType()),
    T.StructField("state", T.StringType()),
    *[T.StructField(name, T.DoubleType()) for name, _ in SHARE_NATURES],
    T.StructField(LABEL, T.IntegerType()),
])

# Short names of the question-answering view, mapped to the cleaned columns.
VIEW_NAME = "paiements"
VIEW_COLUMNS = [
    ("professionnel_id", CMS.id),
    ("etat", CMS.state),
    ("specialite", CMS.specialty),
    ("laboratoire", CMS.payer),
    ("montant", CMS.amount),
    ("nature", CMS.nature),
    ("annee", CMS.year),
]
